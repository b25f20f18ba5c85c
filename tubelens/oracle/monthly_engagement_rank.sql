SELECT name, year, month, engagement_rate,
       CAST(rank() OVER (PARTITION BY year, month ORDER BY engagement_rate DESC) AS INT) AS rank
FROM report WHERE engagement_rate IS NOT NULL
