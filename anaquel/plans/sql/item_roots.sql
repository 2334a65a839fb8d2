WITH RECURSIVE reached AS (
    SELECT i.item_id, i.item_id AS root_item_id, CAST(0 AS BIGINT) AS n_steps,
           if(i.parent_item_id IS NULL, 'rooted', 'dangling') AS outcome
    FROM item_master i ANTI JOIN item_master parent ON parent.item_id = i.parent_item_id
    UNION ALL
    SELECT child.item_id, root_item_id, n_steps + 1, outcome
    FROM reached JOIN item_master child ON child.parent_item_id = reached.item_id
)
SELECT item_id, root_item_id, n_steps, coalesce(outcome, 'loop') AS outcome
FROM item_master LEFT JOIN reached USING (item_id)
