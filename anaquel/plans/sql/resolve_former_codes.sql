-- uses: unknown_codes
SELECT stripped_code, n_requests, count(DISTINCT h.item_id) AS n_items,
       first(h.item_id ORDER BY h.registered_at DESC NULLS LAST, h.item_id) AS item_id,
       max(h.registered_at) AS held_at
FROM unknown_codes
LEFT JOIN (SELECT * FROM item_history SEMI JOIN item_master USING (item_id)) h
       ON h.item_code = stripped_code
GROUP BY stripped_code, n_requests
