, versions AS (
  SELECT DISTINCT request_id AS channel_id, fetched_at AS valid_from, response.items[1].snippet.title AS name,
         CAST(response.items[1].statistics.subscriberCount AS BIGINT) AS subscriber_count,
         CAST(response.items[1].statistics.viewCount AS BIGINT) AS view_count,
         CAST(response.items[1].statistics.videoCount AS BIGINT) AS video_count
  FROM channel_responses WHERE len(response.items) > 0
)
SELECT channel_id, valid_from, lead(valid_from) OVER (PARTITION BY channel_id ORDER BY valid_from) AS valid_to,
       name, subscriber_count, view_count, video_count
FROM versions
