-- uses: count_by_key
WITH RECURSIVE below AS (
    SELECT item_id AS top, item_id FROM item_master
    UNION
    SELECT top, child.item_id
    FROM below JOIN item_master child ON child.parent_item_id = below.item_id
)
SELECT top AS item_id, count(*) AS n_items,
       coalesce(max(n_registered) FILTER (below.item_id = top), 0) AS n_own_assets,
       CAST(coalesce(sum(n_registered), 0) AS BIGINT) AS n_subtree_assets
FROM below LEFT JOIN count_by_key USING (item_id)
GROUP BY top
