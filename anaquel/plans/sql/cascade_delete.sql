-- uses: stored_members
WITH RECURSIVE named AS (
    SELECT table_name, record_id FROM stored_members
    INTERSECT SELECT table_name, old_id FROM hierarchy_changes WHERE op = 'DELETE'
), removed AS (
    SELECT * FROM named
    UNION
    SELECT child.table_name, child.record_id
    FROM removed r JOIN stored_members child
      ON child.parent_id = r.record_id
     AND child.table_name = CASE r.table_name WHEN 'item_group' THEN 'item_class'
                                              WHEN 'item_class' THEN 'item_family' END
)
SELECT table_name, record_id,
       CASE WHEN named.record_id IS NOT NULL THEN 'deleted'
            WHEN removed.record_id IS NOT NULL THEN 'cascaded' ELSE 'kept' END AS outcome,
       (SELECT count(*) FROM item_master
        WHERE family_id = removed.record_id AND removed.table_name = 'item_family')
           AS n_dangling_items
FROM stored_members
LEFT JOIN named USING (table_name, record_id)
LEFT JOIN removed USING (table_name, record_id)
