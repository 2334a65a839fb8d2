WITH uses AS (
    SELECT 'group' AS tier, group_name AS member_name, kind || '/' || group_code AS path
    FROM catalog_rows
    UNION ALL
    SELECT 'class', class_name, kind || '/' || group_code || '/' || class_code FROM catalog_rows
)
SELECT tier, member_name, list(DISTINCT path ORDER BY path) AS code_paths, count(*) AS n_rows
FROM uses
WHERE member_name IS NOT NULL AND path IS NOT NULL
GROUP BY tier, member_name
HAVING count(DISTINCT path) > 1
