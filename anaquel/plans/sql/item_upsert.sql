WITH listed AS (
    SELECT group_code || class_code || family_code || item_no AS code,
           first(item_name ORDER BY row_no) AS name
    FROM catalog_rows
    WHERE code IS NOT NULL AND item_name IS NOT NULL
    GROUP BY code
)
SELECT item_id, item_code, coalesce(name, i.item_name) AS item_name,
       CASE WHEN coalesce(name, i.item_name) IS DISTINCT FROM i.item_name THEN 'renamed'
            ELSE 'kept' END AS outcome,
       CASE WHEN outcome = 'renamed' THEN
           (SELECT coalesce(max(version_no), 0) + 1 FROM item_history h WHERE h.item_id = i.item_id)
       END AS saved_version_no
FROM item_master i LEFT JOIN listed ON code = item_code
UNION ALL
SELECT (SELECT coalesce(max(item_id), 1) FROM item_master) + row_number() OVER (ORDER BY code),
       code, name, 'inserted', NULL
FROM listed ANTI JOIN item_master ON code = item_code
