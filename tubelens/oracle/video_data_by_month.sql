SELECT CAST(year(published_at) AS INT) AS year, CAST(month(published_at) AS INT) AS month,
       COUNT(*) AS videos
FROM vid_data GROUP BY 1, 2
