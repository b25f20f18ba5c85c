SELECT c.id AS channel_id, c.name, COUNT(d.video_id) AS videos, CAST(SUM(d.view_count) AS BIGINT) AS total_views,
       SUM(d.m) / NULLIF(COUNT(d.m), 0) / 1000 AS engagement_rate,
       MIN(d.published_at) AS first_video_date, MAX(d.published_at) AS last_video_date
FROM ch_data c LEFT JOIN detail d ON d.channel_id = c.id GROUP BY 1, 2
