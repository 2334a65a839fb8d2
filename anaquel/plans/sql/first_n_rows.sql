SELECT * FROM catalog_rows ORDER BY row_no LIMIT 5
