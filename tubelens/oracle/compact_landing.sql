, needs AS (
  SELECT 'channel' AS source, channel_id AS request_id FROM req
  UNION ALL SELECT DISTINCT 'playlist', playlist_id FROM uploads
  UNION ALL SELECT 'status', video_id FROM listed
  UNION ALL SELECT 'video', video_id FROM processed
),
marked AS (
  SELECT e.*, n.request_id IS NOT NULL AS needed,
         fetched_at = max(fetched_at) OVER (PARTITION BY source, e.request_id, page_token) AS newest,
         row_number() OVER (PARTITION BY source, e.request_id, page_token ORDER BY fetched_at DESC) AS place
  FROM (SELECT * FROM envelopes) e LEFT JOIN needs n USING (source, request_id)
)
SELECT s.source, COUNT(m.source) AS lines, COUNT(*) FILTER (needed AND place = 1) AS kept,
       COUNT(*) FILTER (needed AND newest AND place > 1) AS repeated,
       COUNT(*) FILTER (needed AND NOT newest) AS replaced, COUNT(*) FILTER (NOT needed) AS unneeded
FROM (VALUES ('channel'), ('playlist'), ('status'), ('video')) s(source) LEFT JOIN marked m ON m.source = s.source
GROUP BY 1
