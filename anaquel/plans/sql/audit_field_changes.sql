WITH fields AS (
    SELECT seq,
           unnest(['id', 'code', 'name', 'parent_id', 'prefix', 'kind', 'item_kind', 'active'])
               AS field_name,
           table_name, new_id AS record_id,
           unnest([old_id::TEXT, old_code, old_name, old_parent_id::TEXT, old_prefix, old_kind,
                   old_item_kind, old_active::TEXT]) AS old_value,
           unnest([new_id::TEXT, new_code, new_name, new_parent_id::TEXT, new_prefix, new_kind,
                   new_item_kind, new_active::TEXT]) AS new_value,
           if(actor <> '', actor, db_user) AS actor, changed_at
    FROM hierarchy_changes
    WHERE op = 'UPDATE'
)
SELECT DISTINCT * FROM fields WHERE old_value IS DISTINCT FROM new_value
