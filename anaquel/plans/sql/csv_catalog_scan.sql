-- uses: delivered_lines
SELECT row_number() OVER (ORDER BY file_name, line_no) AS row_no, file_name,
       f[1] AS kind, f[2] AS item_kind, f[3] AS group_code, f[4] AS group_name,
       f[5] AS class_code, f[6] AS class_name, f[7] AS family_code, f[8] AS family_name,
       f[9] AS item_no, f[10] AS item_name
FROM delivered_lines
WHERE n_fields <= 10
