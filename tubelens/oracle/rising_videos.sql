SELECT channel_id, CAST(rank AS INT) AS rank, video_id, title, view_count, age_days, views_per_day FROM (
  SELECT channel_id, video_id, title, view_count, age_days,
         view_count / greatest(age_days, 1) AS views_per_day,
         row_number() OVER (PARTITION BY channel_id
                            ORDER BY view_count / greatest(age_days, 1) DESC, video_id) AS rank
  FROM (
    SELECT b.channel_id, v.id AS video_id, v.title, v.view_count,
           CAST(floor(epoch(v.fetched_at) / 86400) AS BIGINT) - (v.published_at - DATE '1970-01-01') AS age_days
    FROM bridge b
    JOIN (SELECT item.id AS id, item.snippet.title AS title, fetched_at,
                 TRY_CAST(substr(item.snippet.publishedAt, 1, 10) AS DATE) AS published_at,
                 CAST(item.statistics.viewCount AS BIGINT) AS view_count
          FROM vd_staged) v ON v.id = b.video_id
    WHERE v.view_count IS NOT NULL AND v.published_at IS NOT NULL))
WHERE rank <= 10
