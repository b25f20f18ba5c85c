SELECT time_bucket(INTERVAL 1 HOUR, fetched_at) AS hour_start, COUNT(*) AS lines,
       COUNT(*) FILTER (WHERE epoch_us(landed_at) - epoch_us(fetched_at) > 6 * 3600000000) AS late_lines
FROM video_responses GROUP BY 1
