SELECT g.playlist_id,
       MAX(CASE WHEN g.page_token IS NULL THEN g.declared_total END) AS declared_total,
       COUNT(*) AS pages,
       CAST(SUM(coalesce(len(g.items), 0)) AS BIGINT) AS listed_items,
       (SELECT COUNT(DISTINCT i.video_id) FROM pl_items i WHERE i.playlist_id = g.playlist_id) AS distinct_videos
FROM pg_cur g GROUP BY 1 HAVING bool_or(g.page_token IS NULL)
