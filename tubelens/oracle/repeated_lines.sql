, lines AS (
  SELECT 'channel' AS source, request_id, NULL::VARCHAR AS page_token, fetched_at, landed_at, md5(CAST(response AS VARCHAR)) AS h FROM channel_responses
  UNION ALL SELECT 'playlist', request_id, page_token, fetched_at, landed_at, md5(CAST(response AS VARCHAR)) FROM playlist_pages
  UNION ALL SELECT 'status', request_id, NULL, fetched_at, landed_at, md5(CAST(response AS VARCHAR)) FROM status_responses
  UNION ALL SELECT 'video', request_id, NULL, fetched_at, landed_at, md5(CAST(response AS VARCHAR)) FROM video_responses
)
SELECT source, request_id, page_token, fetched_at, COUNT(*) AS copies
FROM lines GROUP BY source, request_id, page_token, fetched_at, landed_at, h HAVING COUNT(*) >= 2
