SELECT p.video_id, v.fetched_at, CAST(v.item_count AS INT) AS item_count
FROM processed p JOIN vd_cur v ON v.video_id = p.video_id
