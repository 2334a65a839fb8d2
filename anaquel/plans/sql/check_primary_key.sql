-- uses: table_keys
WITH keyed AS (
    SELECT table_name AS check_name, [CAST(id AS VARCHAR)] AS parts FROM table_keys
    UNION ALL SELECT 'item_history', CAST([item_id, version_no] AS VARCHAR[]) FROM item_history
    UNION ALL SELECT 'catalog_rows', [kind, group_code, class_code, family_code, item_no]
              FROM catalog_rows
    UNION ALL SELECT 'item_code', [item_code] FROM item_master
), counted AS (
    SELECT check_name, list_count(parts) < len(parts) AS has_null, count(*) AS n
    FROM keyed GROUP BY check_name, parts
)
SELECT check_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS n_rows,
       CAST(coalesce(sum(n) FILTER (has_null), 0) AS BIGINT) AS n_null_keys,
       count(*) FILTER (NOT has_null AND n > 1) AS n_repeated_keys,
       CAST(coalesce(sum(n - 1) FILTER (NOT has_null), 0) AS BIGINT) AS n_surplus_rows,
       n_null_keys = 0 AND n_repeated_keys = 0 AS passed
FROM unnest(['item_group', 'item_class', 'item_family', 'item_master', 'assets', 'item_history',
             'catalog_rows', 'item_code']) t(check_name)
LEFT JOIN counted USING (check_name)
GROUP BY check_name
