, d AS (
  SELECT item.id AS video_id, item.contentDetails.duration AS t,
         regexp_extract(item.contentDetails.duration, '^P([^T]*)', 1) AS date_part,
         regexp_extract(item.contentDetails.duration, 'T(.*)$', 1) AS time_part
  FROM vd_staged
)
SELECT video_id, t AS duration_text,
         coalesce(TRY_CAST(nullif(regexp_extract(t, '([0-9]+)H', 1), '') AS BIGINT), 0) * 3600
       + coalesce(TRY_CAST(nullif(regexp_extract(t, '([0-9]+)M', 1), '') AS BIGINT), 0) * 60
       + coalesce(TRY_CAST(nullif(regexp_extract(t, '([0-9]+)S', 1), '') AS BIGINT), 0) AS seconds,
         coalesce(TRY_CAST(nullif(regexp_extract(date_part, '([0-9]+)D', 1), '') AS BIGINT), 0) * 86400
       + coalesce(TRY_CAST(nullif(regexp_extract(time_part, '([0-9]+)H', 1), '') AS BIGINT), 0) * 3600
       + coalesce(TRY_CAST(nullif(regexp_extract(time_part, '([0-9]+)M', 1), '') AS BIGINT), 0) * 60
       + coalesce(TRY_CAST(nullif(regexp_extract(time_part, '([0-9]+)(\.[0-9]*)?S', 1), '') AS BIGINT), 0) AS full_seconds
FROM d
WHERE coalesce(TRY_CAST(nullif(regexp_extract(date_part, '([0-9]+)D', 1), '') AS BIGINT), 0) > 0
