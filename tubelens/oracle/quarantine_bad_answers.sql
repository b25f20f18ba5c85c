, ch AS (SELECT request_id, fetched_at, response.items[1] AS it FROM channel_responses WHERE len(response.items) > 0),
st AS (SELECT request_id, fetched_at, response.items[1] AS it FROM status_responses WHERE len(response.items) > 0),
vd AS (SELECT request_id, fetched_at, response.items[1] AS it FROM video_responses WHERE len(response.items) > 0),
ch_counts AS (SELECT request_id, fetched_at, unnest([it.statistics.videoCount, it.statistics.subscriberCount, it.statistics.viewCount]) AS t FROM ch),
vd_counts AS (SELECT request_id, fetched_at, unnest([it.statistics.viewCount, it.statistics.likeCount, it.statistics.commentCount]) AS t FROM vd),
bad AS (
  SELECT 'channel' AS source, request_id, fetched_at, 'id_mismatch' AS reason FROM ch
  WHERE it.id IS NULL OR it.id <> request_id
  UNION ALL SELECT 'status', request_id, fetched_at, 'id_mismatch' FROM st WHERE it.id IS NULL OR it.id <> request_id
  UNION ALL SELECT 'video', request_id, fetched_at, 'id_mismatch' FROM vd WHERE it.id IS NULL OR it.id <> request_id
  UNION ALL SELECT 'channel', request_id, fetched_at, 'bad_count' FROM ch_counts
  WHERE t IS NOT NULL AND NOT (regexp_full_match(t, '[0-9]+') AND TRY_CAST(t AS BIGINT) IS NOT NULL)
  UNION ALL SELECT 'video', request_id, fetched_at, 'bad_count' FROM vd_counts
  WHERE t IS NOT NULL AND NOT (regexp_full_match(t, '[0-9]+') AND TRY_CAST(t AS BIGINT) IS NOT NULL)
  UNION ALL SELECT 'channel', request_id, fetched_at, 'bad_date' FROM ch
  WHERE it.snippet.publishedAt IS NOT NULL
    AND NOT (regexp_full_match(substr(it.snippet.publishedAt, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             AND TRY_CAST(substr(it.snippet.publishedAt, 1, 10) AS DATE) IS NOT NULL)
  UNION ALL SELECT 'video', request_id, fetched_at, 'bad_date' FROM vd
  WHERE it.snippet.publishedAt IS NOT NULL
    AND NOT (regexp_full_match(substr(it.snippet.publishedAt, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             AND TRY_CAST(substr(it.snippet.publishedAt, 1, 10) AS DATE) IS NOT NULL)
)
SELECT DISTINCT source, request_id, fetched_at, reason FROM bad
