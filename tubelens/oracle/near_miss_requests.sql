, missing AS (
  SELECT r.channel_id FROM req r LEFT JOIN ch_cur c ON c.request_id = r.channel_id
  WHERE coalesce(c.item_count, 0) = 0
)
SELECT m.channel_id AS requested_id, f.request_id AS channel_id
FROM missing m JOIN found f
  ON lower(regexp_replace(m.channel_id, '^\s+|\s+$', '', 'g')) = lower(regexp_replace(f.request_id, '^\s+|\s+$', '', 'g'))
WHERE m.channel_id <> f.request_id
