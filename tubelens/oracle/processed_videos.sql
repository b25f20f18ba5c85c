SELECT video_id FROM processed
