-- uses: resolved_requests
SELECT item_code, min(row_no) AS first_row_no, stripped_code, n_matches, item_id
FROM resolved_requests
WHERE item_code IS NOT NULL
GROUP BY ALL
