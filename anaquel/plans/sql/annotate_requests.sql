-- uses: resolved_requests
SELECT row_no, request_id, item_code, description, quantity, coalesce(item_id, 0) AS item_id
FROM resolved_requests
