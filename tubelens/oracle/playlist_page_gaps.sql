, pls AS (SELECT DISTINCT playlist_id FROM uploads WHERE playlist_id IS NOT NULL),
expected AS (
  SELECT playlist_id, NULL::VARCHAR AS page_token FROM pls
  UNION SELECT playlist_id, next_token FROM pg_cur WHERE next_token IS NOT NULL AND next_token <> ''
),
landed AS (
  SELECT DISTINCT request_id AS playlist_id, page_token FROM playlist_pages
  WHERE request_id IN (SELECT playlist_id FROM pls)
)
SELECT e.playlist_id, e.page_token, 'missing' AS problem FROM expected e
WHERE NOT EXISTS (SELECT 1 FROM landed l WHERE l.playlist_id = e.playlist_id
                  AND l.page_token IS NOT DISTINCT FROM e.page_token)
UNION ALL
SELECT l.playlist_id, l.page_token, 'orphan' FROM landed l
WHERE NOT EXISTS (SELECT 1 FROM expected e WHERE l.playlist_id = e.playlist_id
                  AND l.page_token IS NOT DISTINCT FROM e.page_token)
