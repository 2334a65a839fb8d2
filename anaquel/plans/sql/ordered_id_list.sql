-- uses: resolved_requests
SELECT request_id, coalesce(string_agg(item_id, ',' ORDER BY first_row_no), '') AS id_list,
       count(item_id) AS n_ids
FROM (SELECT request_id, item_code, item_id, min(row_no) AS first_row_no
      FROM resolved_requests GROUP BY ALL)
GROUP BY request_id
