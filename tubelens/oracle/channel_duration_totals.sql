SELECT channel_id, COUNT(*) AS videos, COUNT(duration) AS with_duration,
       CAST(SUM(duration) AS BIGINT) AS total_seconds, MAX(duration) AS max_seconds
FROM detail GROUP BY 1
