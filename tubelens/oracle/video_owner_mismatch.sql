SELECT b.channel_id, b.video_id, v.item.snippet.channelId AS detail_channel_id
FROM bridge b JOIN vd_cur v ON v.video_id = b.video_id
WHERE v.item_count > 0 AND (v.item.snippet.channelId IS NULL OR v.item.snippet.channelId <> b.channel_id)
