, latest AS (
  SELECT request_id, fetched_at, response.items[1] AS item FROM channel_responses WHERE len(response.items) > 0
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY fetched_at DESC) = 1
)
SELECT request_id AS id, item.snippet.title AS name,
       TRY_CAST(substr(item.snippet.publishedAt, 1, 10) AS DATE) AS published_at,
       CAST(item.statistics.videoCount AS BIGINT) AS video_count,
       CAST(item.statistics.subscriberCount AS BIGINT) AS subscriber_count,
       CAST(item.statistics.viewCount AS BIGINT) AS view_count,
       fetched_at
FROM latest
