, answers AS (
  SELECT DISTINCT request_id, fetched_at, response.items[1].status.uploadStatus AS status
  FROM status_responses WHERE len(response.items) > 0
)
SELECT request_id AS video_id, (list(status ORDER BY fetched_at))[1] AS first_status,
       (list(status ORDER BY fetched_at DESC))[1] AS current_status, COUNT(*) AS answers
FROM answers GROUP BY 1 HAVING COUNT(DISTINCT status) >= 2
