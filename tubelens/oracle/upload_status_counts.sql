, pairs AS (SELECT DISTINCT channel_id, video_id FROM ch_items WHERE video_id IS NOT NULL)
SELECT p.channel_id, s.upload_status, COUNT(*) AS videos
FROM pairs p LEFT JOIN st_cur s ON s.video_id = p.video_id GROUP BY 1, 2
