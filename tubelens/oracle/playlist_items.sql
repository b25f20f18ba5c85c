SELECT playlist_id, page_token, video_id FROM pl_items
