SELECT channel_name AS name, year, COUNT(*) AS number_of_videos,
       CAST(SUM(view_count) AS BIGINT) AS total_view_count,
       SUM(m) / NULLIF(COUNT(m), 0) / 1000 AS engagement_rate
FROM detail WHERE channel_name IS NOT NULL AND published_at IS NOT NULL
GROUP BY 1, 2
