-- uses: first_per_key
SELECT row_no, class_name, coalesce(class_id, 1) AS class_id
FROM catalog_rows LEFT JOIN first_per_key USING (class_name)
