SELECT name, year, month,
       lag(year) OVER w AS prev_year, lag(month) OVER w AS prev_month,
       total_view_count - lag(total_view_count) OVER w AS view_change,
       number_of_videos - lag(number_of_videos) OVER w AS video_change
FROM report
WINDOW w AS (PARTITION BY name ORDER BY year, month)
