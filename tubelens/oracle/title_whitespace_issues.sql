SELECT id AS video_id, title,
       regexp_replace(title, '^[ \t\n\r]+|[ \t\n\r]+$', '', 'g') AS trimmed,
       CASE WHEN regexp_matches(title, '^[ \t\n\r]') AND regexp_matches(title, '[ \t\n\r]$') THEN 'both'
            WHEN regexp_matches(title, '^[ \t\n\r]') THEN 'leading' ELSE 'trailing' END AS side
FROM vid_data
WHERE title IS NOT NULL AND (regexp_matches(title, '^[ \t\n\r]') OR regexp_matches(title, '[ \t\n\r]$'))
