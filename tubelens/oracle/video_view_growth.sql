, answers AS (
  SELECT DISTINCT request_id, fetched_at, CAST(response.items[1].statistics.viewCount AS BIGINT) AS views
  FROM video_responses
  WHERE len(response.items) > 0 AND response.items[1].statistics.viewCount IS NOT NULL
)
SELECT request_id AS video_id, MIN(fetched_at) AS first_fetched_at, MAX(fetched_at) AS last_fetched_at,
       arg_min(views, fetched_at) AS first_views, arg_max(views, fetched_at) AS last_views,
       arg_max(views, fetched_at) - arg_min(views, fetched_at) AS growth, COUNT(*) AS answers
FROM answers GROUP BY 1 HAVING COUNT(*) >= 2
