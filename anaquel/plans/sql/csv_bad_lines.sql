-- uses: delivered_lines
SELECT file_name, line_no, n_fields,
       CASE WHEN n_fields > 10 THEN 'rejected' ELSE 'padded' END AS outcome, raw_line
FROM delivered_lines
WHERE n_fields <> 10
