, counts AS (
  SELECT 'channel' AS source, request_id AS id, unnest(['videoCount', 'subscriberCount', 'viewCount']) AS field,
         unnest([item.statistics.videoCount, item.statistics.subscriberCount, item.statistics.viewCount]) AS text
  FROM ch_cur WHERE item_count > 0
  UNION ALL
  SELECT 'video', video_id, unnest(['viewCount', 'likeCount', 'commentCount']),
         unnest([item.statistics.viewCount, item.statistics.likeCount, item.statistics.commentCount])
  FROM vd_cur WHERE item_count > 0
)
SELECT source, id, field, CAST(text AS BIGINT) AS value FROM counts WHERE text IS NOT NULL
