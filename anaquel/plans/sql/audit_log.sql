WITH sides AS (
    SELECT seq, table_name, 'old' AS side, old_id AS id, old_code AS code, old_name AS name,
           old_parent_id AS parent, old_prefix AS prefix, old_kind AS kind,
           old_item_kind AS item_kind, old_active AS active
    FROM hierarchy_changes WHERE op <> 'INSERT'
    UNION
    SELECT seq, table_name, 'new', new_id, new_code, new_name, new_parent_id, new_prefix, new_kind,
           new_item_kind, new_active
    FROM hierarchy_changes WHERE op <> 'DELETE'
), rendered AS (
    SELECT seq, side, CAST(CASE table_name
        WHEN 'item_group' THEN json_object('group_id', id, 'group_code', code, 'group_name', name,
                                           'kind', kind, 'item_kind', item_kind, 'active', active)
        WHEN 'item_class' THEN json_object('class_id', id, 'class_code', code, 'class_name', name,
                                           'group_id', parent, 'active', active)
        ELSE json_object('family_id', id, 'family_code', code, 'family_name', name,
                         'class_id', parent, 'family_prefix', prefix, 'active', active)
    END AS VARCHAR) AS json
    FROM sides
)
SELECT row_number() OVER (ORDER BY seq) AS audit_id, seq, table_name, op,
       if(op = 'DELETE', old_id, new_id) AS record_id,
       (SELECT json FROM rendered r WHERE r.seq = c.seq AND side = 'old') AS old_values,
       (SELECT json FROM rendered r WHERE r.seq = c.seq AND side = 'new') AS new_values,
       if(actor <> '', actor, db_user) AS actor, changed_at
FROM (SELECT DISTINCT * FROM hierarchy_changes) c
WHERE record_id IS NOT NULL
