, answers AS (
  SELECT DISTINCT request_id, fetched_at,
         CAST(response.items[1].statistics.subscriberCount AS BIGINT) AS subs,
         CAST(response.items[1].statistics.viewCount AS BIGINT) AS views
  FROM channel_responses WHERE len(response.items) > 0
)
SELECT request_id AS channel_id, MIN(fetched_at) AS first_fetched_at, MAX(fetched_at) AS last_fetched_at,
       (list(subs ORDER BY fetched_at))[1] AS first_subscribers,
       (list(subs ORDER BY fetched_at DESC))[1] AS last_subscribers,
       (list(views ORDER BY fetched_at))[1] AS first_views,
       (list(views ORDER BY fetched_at DESC))[1] AS last_views,
       COUNT(*) AS answers
FROM answers GROUP BY 1 HAVING COUNT(*) >= 2
