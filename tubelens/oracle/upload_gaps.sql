, days AS (
  SELECT DISTINCT channel_id, channel_name AS name, published_at AS day FROM detail WHERE published_at IS NOT NULL
),
gaps AS (
  SELECT *, lead(day) OVER (PARTITION BY channel_id ORDER BY day) - day AS gap FROM days
),
longest AS (
  SELECT channel_id, gap, day FROM gaps WHERE gap IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY channel_id ORDER BY gap DESC, day) = 1
),
seen AS (
  SELECT u.channel_id, CAST(MAX(p.fetched_at) AS DATE) AS day
  FROM uploads u JOIN playlist_pages p ON p.request_id = u.playlist_id GROUP BY 1
)
SELECT g.channel_id, g.name, COUNT(*) AS upload_days, MAX(g.day) AS last_upload, AVG(g.gap) AS mean_gap_days,
       CAST(any_value(l.gap) AS INT) AS longest_gap_days, any_value(l.day) AS longest_gap_start,
       CAST(any_value(s.day) - MAX(g.day) AS INT) AS silent_days
FROM gaps g JOIN seen s USING (channel_id) LEFT JOIN longest l USING (channel_id) GROUP BY 1, 2
