SELECT channel_id, channel_name, channel_view_count, video_id, title, published_at, duration, view_count,
       like_count, comment_count, m / 1000 AS rate, year, month
FROM detail
