SELECT channel_id, category_id, year, month, videos, total_views,
       videos - lag(videos) OVER (PARTITION BY channel_id, category_id ORDER BY year, month) AS videos_change
FROM (
  SELECT b.channel_id, v.category_id, year(v.published_at) AS year, month(v.published_at) AS month,
         COUNT(*) AS videos, CAST(SUM(v.view_count) AS BIGINT) AS total_views
  FROM bridge b
  JOIN (SELECT item.id AS id, item.snippet.categoryId AS category_id,
               TRY_CAST(substr(item.snippet.publishedAt, 1, 10) AS DATE) AS published_at,
               CAST(item.statistics.viewCount AS BIGINT) AS view_count
        FROM vd_staged) v ON v.id = b.video_id
  WHERE v.published_at IS NOT NULL
  GROUP BY 1, 2, 3, 4
)
