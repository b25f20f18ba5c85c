SELECT name, COUNT(DISTINCT id) AS channels FROM ch_data WHERE name IS NOT NULL
GROUP BY 1 HAVING COUNT(DISTINCT id) >= 2
