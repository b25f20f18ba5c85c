SELECT CAST(year(first) AS INT) AS year, CAST(month(first) AS INT) AS month, COUNT(*) AS new_channels
FROM (SELECT channel_id, MIN(published_at) AS first FROM detail GROUP BY 1)
WHERE first IS NOT NULL GROUP BY 1, 2 ORDER BY year DESC, month DESC
