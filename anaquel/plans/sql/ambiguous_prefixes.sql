-- uses: code_prefix
WITH shared AS (
    SELECT family_prefix, list(family_id ORDER BY family_id) AS family_ids
    FROM item_family
    WHERE family_prefix IS NOT NULL
    GROUP BY family_prefix
    HAVING count(*) > 1
)
SELECT s.*, count(DISTINCT p.item_id) AS n_items, count(a.asset_id) AS n_assets
FROM shared s
LEFT JOIN code_prefix p ON p.code_prefix = s.family_prefix
LEFT JOIN assets a ON a.item_id = p.item_id
GROUP BY ALL
