-- uses: delivered_lines
SELECT f[1] AS kind, f[3] || f[5] || f[7] || f[9] AS item_code, f[8] AS family_name,
       f[10] AS item_name, file_name, count(*) OVER (PARTITION BY kind, item_code) AS n_lines
FROM delivered_lines
WHERE n_fields <= 10 AND kind IS NOT NULL AND item_code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY kind, item_code
                           ORDER BY received_at DESC, file_name DESC, line_no) = 1
