SELECT 'channel' AS kind, channel_id AS id FROM req
WHERE channel_id NOT IN (SELECT request_id FROM channel_responses)
UNION ALL
SELECT 'status', video_id FROM listed WHERE video_id NOT IN (SELECT request_id FROM status_responses)
UNION ALL
SELECT 'detail', video_id FROM processed WHERE video_id NOT IN (SELECT request_id FROM video_responses)
