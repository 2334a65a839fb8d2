SELECT item_code, min(row_no) AS first_row_no FROM request_rows GROUP BY item_code
