SELECT 'channel' AS source, request_id AS id, item.snippet.publishedAt AS published_text,
       CASE WHEN regexp_full_match(substr(item.snippet.publishedAt, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN TRY_CAST(substr(item.snippet.publishedAt, 1, 10) AS DATE) END AS published_date
FROM ch_cur WHERE item_count > 0
UNION ALL
SELECT 'video', video_id, item.snippet.publishedAt,
       CASE WHEN regexp_full_match(substr(item.snippet.publishedAt, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN TRY_CAST(substr(item.snippet.publishedAt, 1, 10) AS DATE) END
FROM vd_cur WHERE item_count > 0
