SELECT l.video_id, s.upload_status, s.video_id IS NOT NULL AS landed
FROM listed l LEFT JOIN st_cur s ON s.video_id = l.video_id
