SELECT source, CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS fetch_day, COUNT(*) AS lines,
       COUNT(*) FILTER (WHERE epoch_us(landed_at) - epoch_us(fetched_at) > 3600000000) AS late_lines,
       CAST(floor(MAX(epoch_us(landed_at) - epoch_us(fetched_at)) / 1000000) AS BIGINT) AS max_lag_seconds
FROM envelopes GROUP BY 1, 2
