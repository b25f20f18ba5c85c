SELECT id AS video_id, CAST(year(published_at) AS INT) AS year, CAST(month(published_at) AS INT) AS month
FROM vid_data
