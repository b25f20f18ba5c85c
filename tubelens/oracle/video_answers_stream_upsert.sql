, latest AS (
  SELECT request_id, fetched_at, response.items[1] AS item FROM video_responses WHERE len(response.items) > 0
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY fetched_at DESC) = 1
)
SELECT request_id AS id, item.snippet.title AS title,
       TRY_CAST(substr(item.snippet.publishedAt, 1, 10) AS DATE) AS published_at,
       CASE WHEN item.contentDetails.duration IS NULL THEN NULL ELSE
           coalesce(TRY_CAST(nullif(regexp_extract(item.contentDetails.duration, '([0-9]+)H', 1), '') AS BIGINT), 0) * 3600
         + coalesce(TRY_CAST(nullif(regexp_extract(item.contentDetails.duration, '([0-9]+)M', 1), '') AS BIGINT), 0) * 60
         + coalesce(TRY_CAST(nullif(regexp_extract(item.contentDetails.duration, '([0-9]+)S', 1), '') AS BIGINT), 0)
       END AS duration,
       CAST(item.statistics.viewCount AS BIGINT) AS view_count,
       CAST(item.statistics.likeCount AS BIGINT) AS like_count,
       CAST(item.statistics.commentCount AS BIGINT) AS comment_count,
       fetched_at
FROM latest
