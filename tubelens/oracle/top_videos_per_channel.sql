SELECT channel_id, CAST(rank AS INT) AS rank, video_id, title, view_count FROM (
  SELECT channel_id, video_id, title, view_count,
         row_number() OVER (PARTITION BY channel_id ORDER BY view_count DESC, video_id) AS rank
  FROM detail WHERE view_count IS NOT NULL)
WHERE rank <= 10
