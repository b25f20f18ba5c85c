SELECT id AS video_id,
       round_even((like_count + comment_count) / NULLIF(view_count, 0) * 1000, 0) / 1000 AS rate
FROM vid_data
