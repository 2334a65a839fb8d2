WITH RECURSIVE held AS (
    SELECT *
    FROM (SELECT item_id, item_code FROM item_master
          UNION SELECT item_id, item_code FROM item_history SEMI JOIN item_master USING (item_id))
    WHERE length(item_code) = 12 AND item_code <> '000000000000'
), links AS (
    SELECT DISTINCT a.item_id, b.item_id AS other FROM held a JOIN held b USING (item_code)
), reached AS (
    SELECT item_id, item_id AS origin
    FROM item_master ANTI JOIN (SELECT * FROM links WHERE other < item_id) USING (item_id)
    UNION
    SELECT other, origin FROM reached JOIN links USING (item_id) WHERE other > origin
)
SELECT *, count(*) OVER (PARTITION BY lineage_id) AS n_items
FROM (SELECT item_id, min(origin) AS lineage_id FROM reached GROUP BY item_id)
