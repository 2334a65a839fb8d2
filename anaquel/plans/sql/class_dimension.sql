-- uses: group_dimension
WITH linked AS (
    SELECT class_code, class_name,
           (SELECT coalesce(min(group_id), 1) FROM group_dimension WHERE group_name = c.group_name)
               AS group_id
    FROM (SELECT DISTINCT class_code, class_name, group_name FROM catalog_rows) c
)
SELECT 1 + row_number() OVER (ORDER BY group_id, class_code, class_name) AS class_id,
       class_code, class_name, group_id, true AS active
FROM linked
UNION ALL
SELECT 1, '00', 'SIN CLASE', 1, true
