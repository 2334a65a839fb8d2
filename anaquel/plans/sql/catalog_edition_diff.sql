-- uses: csv_catalog_scan
WITH entries AS (
    SELECT edition, kind, group_code || class_code || family_code || item_no AS item_code, item_name
    FROM (SELECT 'old' AS edition, * FROM catalog_rows
          UNION ALL BY NAME
          SELECT 'new' AS edition, * FROM csv_catalog_scan)
    WHERE kind IS NOT NULL AND item_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY edition, kind, item_code ORDER BY row_no) = 1
)
SELECT kind, item_code,
       CASE WHEN o.edition IS NULL THEN 'added' WHEN n.edition IS NULL THEN 'removed'
            ELSE 'renamed' END AS outcome,
       o.item_name AS old_name, n.item_name AS new_name
FROM (SELECT * FROM entries WHERE edition = 'old') o
FULL JOIN (SELECT * FROM entries WHERE edition = 'new') n USING (kind, item_code)
WHERE o.edition IS NULL OR n.edition IS NULL OR o.item_name IS DISTINCT FROM n.item_name
