-- uses: class_dimension
WITH listed AS (
    SELECT DISTINCT family_code, group_code || class_code || family_code AS family_prefix,
                    family_name, kind, class_name
    FROM catalog_rows
), linked AS (
    SELECT *,
           (SELECT coalesce(min(class_id), 1) FROM class_dimension WHERE class_name = f.class_name)
               AS class_id
    FROM listed f
)
SELECT 1 + row_number() OVER (ORDER BY class_id, family_code, family_prefix, family_name, kind)
           AS family_id,
       family_code, family_prefix, family_name, class_id, true AS active
FROM linked
UNION ALL
SELECT 1, '0000', '00000000', 'SIN FAMILIA', 1, true
