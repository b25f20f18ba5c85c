SELECT name, year, month, total_view_count,
       CAST(CASE WHEN COUNT(total_view_count) OVER w > 0 THEN SUM(coalesce(total_view_count, 0)) OVER w END AS BIGINT) AS cumulative_views,
       CAST(SUM(number_of_videos) OVER w AS BIGINT) AS cumulative_videos
FROM report
WINDOW w AS (PARTITION BY name ORDER BY year, month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
