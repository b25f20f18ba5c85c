SELECT c.id, c.name, c.published_at, c.video_count, c.subscriber_count, c.view_count, b.channel_id, b.video_id
FROM ch_data c JOIN bridge b ON c.id = b.channel_id
