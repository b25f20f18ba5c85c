, listings AS (
  SELECT channel_id, video_id,
         CASE WHEN regexp_full_match(substr(listed_published, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(substr(listed_published, 1, 10) AS DATE) END AS listing_date
  FROM ch_items
)
SELECT b.channel_id, b.video_id, MIN(l.listing_date) AS listing_date, v.published_at AS detail_date
FROM bridge b JOIN vid_data v ON v.id = b.video_id
JOIN listings l ON l.channel_id = b.channel_id AND l.video_id = b.video_id
WHERE v.published_at IS NOT NULL AND l.listing_date IS NOT NULL AND l.listing_date <> v.published_at
GROUP BY b.channel_id, b.video_id, v.published_at
