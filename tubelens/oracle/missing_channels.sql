SELECT r.channel_id, c.request_id IS NOT NULL AS landed
FROM req r LEFT JOIN ch_cur c ON c.request_id = r.channel_id
WHERE coalesce(c.item_count, 0) = 0
