SELECT b.channel_id, s.item.snippet.categoryId AS category_id, COUNT(*) AS videos,
       CAST(SUM(v.view_count) AS BIGINT) AS total_views
FROM bridge b JOIN vid_data v ON v.id = b.video_id JOIN vd_staged s ON s.video_id = b.video_id
GROUP BY 1, 2
