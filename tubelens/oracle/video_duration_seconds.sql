SELECT video_id, item.contentDetails.duration AS duration_text,
       CASE WHEN item.contentDetails.duration IS NULL THEN NULL ELSE
           coalesce(TRY_CAST(nullif(regexp_extract(item.contentDetails.duration, '([0-9]+)H', 1), '') AS BIGINT), 0) * 3600
         + coalesce(TRY_CAST(nullif(regexp_extract(item.contentDetails.duration, '([0-9]+)M', 1), '') AS BIGINT), 0) * 60
         + coalesce(TRY_CAST(nullif(regexp_extract(item.contentDetails.duration, '([0-9]+)S', 1), '') AS BIGINT), 0)
       END AS seconds
FROM vd_cur WHERE item_count > 0
