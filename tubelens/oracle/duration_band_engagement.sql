SELECT channel_id,
       CASE WHEN duration < 240 THEN 'under_4_min' WHEN duration <= 1200 THEN '4_to_20_min'
            WHEN duration > 1200 THEN 'over_20_min' END AS band,
       COUNT(*) AS videos, CAST(SUM(view_count) AS BIGINT) AS total_views,
       SUM(m) / NULLIF(COUNT(m), 0) / 1000 AS engagement_rate
FROM detail
GROUP BY 1, 2
