SELECT source, COUNT(*) AS lines,
       COUNT(DISTINCT (request_id, page_token)) AS requests,
       COUNT(*) FILTER (WHERE coalesce(item_count, 0) = 0) AS empty_answers,
       MIN(fetched_at) AS first_fetched_at, MAX(fetched_at) AS last_fetched_at, MAX(landed_at) AS last_landed_at
FROM envelopes GROUP BY 1
