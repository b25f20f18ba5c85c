SELECT playlist_id, video_id, COUNT(*) AS listings FROM pl_items GROUP BY 1, 2 HAVING COUNT(*) > 1
