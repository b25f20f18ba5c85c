SELECT request_id AS channel_id, fetched_at, CAST(item_count AS INT) AS item_count
FROM ch_cur WHERE request_id IN (SELECT channel_id FROM req)
