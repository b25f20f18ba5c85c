SELECT 'channel_data' AS "table", COUNT(*) AS row_count FROM ch_data
UNION ALL SELECT 'video_data', COUNT(*) FROM vid_data
UNION ALL SELECT 'channel_to_video', COUNT(*) FROM bridge
