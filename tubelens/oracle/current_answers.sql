SELECT source, request_id, page_token, MAX(fetched_at) AS current_fetched_at, COUNT(*) AS lines,
       COUNT(DISTINCT fetched_at) AS answers, CAST((list(item_count ORDER BY fetched_at DESC))[1] AS INT) AS current_items
FROM envelopes GROUP BY 1, 2, 3
