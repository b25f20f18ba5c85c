, texts AS (
  SELECT 'channel' AS source, request_id AS id, item.snippet.publishedAt AS value FROM ch_cur WHERE item_count > 0
  UNION ALL
  SELECT 'video', video_id, item.snippet.publishedAt FROM vd_cur WHERE item_count > 0
)
SELECT source, id, value FROM texts
WHERE value IS NOT NULL AND NOT (regexp_full_match(substr(value, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                 AND TRY_CAST(substr(value, 1, 10) AS DATE) IS NOT NULL)
