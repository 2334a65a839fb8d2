-- uses: strip_code
SELECT r.*, s.stripped_code, count(i.item_id) AS n_matches, min(i.item_id) AS item_id
FROM request_rows r
JOIN strip_code s ON s.row_no = r.row_no
LEFT JOIN item_master i ON i.item_code = s.stripped_code
GROUP BY ALL
