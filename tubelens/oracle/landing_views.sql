-- Shared definitions over the landed tables (DuckDB), used as CTEs by every
-- reference query in this folder.  The current answer of a request is its
-- line with the latest fetched_at; lists are 1-based here.
req AS (
  SELECT DISTINCT channel_id FROM channel_requests WHERE channel_id IS NOT NULL
),
ch_cur AS (
  SELECT request_id, fetched_at, len(response.items) AS item_count, response.items[1] AS item
  FROM channel_responses
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY fetched_at DESC) = 1
),
found AS (
  SELECT * FROM ch_cur WHERE item_count > 0 AND request_id IN (SELECT channel_id FROM req)
),
uploads AS (
  SELECT request_id AS channel_id, item.contentDetails.relatedPlaylists.uploads AS playlist_id
  FROM found
),
ch_data AS (
  SELECT item.id AS id, item.snippet.title AS name,
         TRY_CAST(substr(item.snippet.publishedAt, 1, 10) AS DATE) AS published_at,
         CAST(item.statistics.videoCount AS BIGINT) AS video_count,
         CAST(item.statistics.subscriberCount AS BIGINT) AS subscriber_count,
         CAST(item.statistics.viewCount AS BIGINT) AS view_count
  FROM found
),
pg_cur AS (
  SELECT request_id AS playlist_id, page_token, fetched_at, response.nextPageToken AS next_token,
         response.pageInfo.totalResults AS declared_total, response.items AS items
  FROM playlist_pages
  WHERE request_id IN (SELECT playlist_id FROM uploads WHERE playlist_id IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY request_id, page_token ORDER BY fetched_at DESC) = 1
),
pl_items AS (
  SELECT playlist_id, page_token, item.contentDetails.videoId AS video_id,
         item.contentDetails.videoPublishedAt AS listed_published
  FROM (SELECT playlist_id, page_token, unnest(items) AS item FROM pg_cur)
),
ch_items AS (
  SELECT u.channel_id, i.playlist_id, i.page_token, i.video_id, i.listed_published
  FROM pl_items i JOIN uploads u ON u.playlist_id = i.playlist_id
),
listed AS (
  SELECT DISTINCT video_id FROM pl_items WHERE video_id IS NOT NULL
),
st_cur AS (
  SELECT request_id AS video_id, fetched_at, len(response.items) AS item_count,
         response.items[1].status.uploadStatus AS upload_status
  FROM status_responses
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY fetched_at DESC) = 1
),
processed AS (
  SELECT l.video_id FROM listed l JOIN st_cur s ON s.video_id = l.video_id
  WHERE s.upload_status = 'processed'
),
bridge AS (
  SELECT DISTINCT c.channel_id, c.video_id
  FROM ch_items c JOIN st_cur s ON s.video_id = c.video_id
  WHERE s.upload_status = 'processed'
),
vd_cur AS (
  SELECT request_id AS video_id, fetched_at, len(response.items) AS item_count,
         response.items[1] AS item
  FROM video_responses
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY fetched_at DESC) = 1
),
vd_staged AS (
  SELECT * FROM vd_cur WHERE item_count > 0 AND video_id IN (SELECT video_id FROM bridge)
),
vd_rows AS (
  SELECT video_id, item.id AS id, item.snippet.title AS title,
         TRY_CAST(substr(item.snippet.publishedAt, 1, 10) AS DATE) AS published_at,
         CASE WHEN item.contentDetails.duration IS NULL THEN NULL ELSE
             coalesce(TRY_CAST(nullif(regexp_extract(item.contentDetails.duration, '([0-9]+)H', 1), '') AS BIGINT), 0) * 3600
           + coalesce(TRY_CAST(nullif(regexp_extract(item.contentDetails.duration, '([0-9]+)M', 1), '') AS BIGINT), 0) * 60
           + coalesce(TRY_CAST(nullif(regexp_extract(item.contentDetails.duration, '([0-9]+)S', 1), '') AS BIGINT), 0)
         END AS duration,
         CAST(item.statistics.viewCount AS BIGINT) AS view_count,
         CAST(item.statistics.likeCount AS BIGINT) AS like_count,
         CAST(item.statistics.commentCount AS BIGINT) AS comment_count
  FROM vd_staged
),
vid_data AS (
  SELECT * EXCLUDE (video_id) FROM vd_rows
),
detail AS (
  SELECT c.request_id AS channel_id, c.item.snippet.title AS channel_name,
         CAST(c.item.statistics.viewCount AS BIGINT) AS channel_view_count,
         v.video_id, v.title, v.published_at, v.duration, v.view_count, v.like_count,
         v.comment_count,
         round_even((v.like_count + v.comment_count) / NULLIF(v.view_count, 0) * 1000, 0) AS m,
         CAST(year(v.published_at) AS INT) AS year, CAST(month(v.published_at) AS INT) AS month
  FROM found c JOIN bridge b ON c.request_id = b.channel_id JOIN vd_rows v ON v.video_id = b.video_id
),
report AS (
  SELECT channel_name AS name, year, month, COUNT(*) AS number_of_videos,
         CAST(SUM(view_count) AS BIGINT) AS total_view_count,
         SUM(m) / NULLIF(COUNT(m), 0) / 1000 AS engagement_rate
  FROM detail WHERE channel_name IS NOT NULL AND published_at IS NOT NULL
  GROUP BY 1, 2, 3
),
envelopes AS (
  SELECT 'channel' AS source, request_id, NULL::VARCHAR AS page_token, fetched_at, landed_at,
         len(response.items) AS item_count FROM channel_responses
  UNION ALL
  SELECT 'playlist', request_id, page_token, fetched_at, landed_at, len(response.items) FROM playlist_pages
  UNION ALL
  SELECT 'status', request_id, NULL, fetched_at, landed_at, len(response.items) FROM status_responses
  UNION ALL
  SELECT 'video', request_id, NULL, fetched_at, landed_at, len(response.items) FROM video_responses
),
