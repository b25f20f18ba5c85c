, pairs AS (SELECT DISTINCT channel_id, video_id FROM ch_items WHERE video_id IS NOT NULL),
flags AS (
  SELECT p.channel_id, p.video_id, coalesce(s.item_count, 0) > 0 AS with_status,
         coalesce(s.upload_status = 'processed', false) AS processed,
         coalesce(v.item_count, 0) > 0 AS with_details
  FROM pairs p LEFT JOIN st_cur s ON s.video_id = p.video_id LEFT JOIN vd_cur v ON v.video_id = p.video_id
)
SELECT f.request_id AS channel_id, COUNT(x.video_id) AS listed,
       COUNT(*) FILTER (WHERE x.with_status) AS with_status,
       COUNT(*) FILTER (WHERE x.processed) AS processed,
       COUNT(*) FILTER (WHERE x.processed AND x.with_details) AS with_details
FROM found f LEFT JOIN flags x ON x.channel_id = f.request_id GROUP BY 1
