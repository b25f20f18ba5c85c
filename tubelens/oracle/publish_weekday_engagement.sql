SELECT channel_id, CAST(isodow(published_at) AS INT) AS weekday,
       COUNT(*) AS videos, CAST(SUM(view_count) AS BIGINT) AS total_views,
       SUM(m) / NULLIF(COUNT(m), 0) / 1000 AS engagement_rate
FROM detail
WHERE published_at IS NOT NULL
GROUP BY 1, 2
