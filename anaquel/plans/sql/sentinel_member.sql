WITH linked AS (
    SELECT class_code, class_name, coalesce(min(group_id), 1) AS group_id
    FROM catalog_rows LEFT JOIN item_group USING (group_name)
    GROUP BY class_code, class_name, group_name
)
SELECT 1 + row_number() OVER (ORDER BY group_id, class_code, class_name) AS class_id,
       class_code, class_name, group_id, true AS active
FROM linked
UNION ALL
SELECT 1, '00', 'SIN CLASE', 1, true
