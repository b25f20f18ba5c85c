SELECT tag, COUNT(DISTINCT video_id) AS videos
FROM (SELECT video_id, unnest(item.snippet.tags) AS tag FROM vd_staged)
WHERE tag IS NOT NULL GROUP BY 1
