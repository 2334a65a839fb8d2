WITH timeline AS (
    SELECT item_id, version_no, item_code, item_name
    FROM item_history SEMI JOIN item_master USING (item_id)
    WHERE version_no >= 1
    QUALIFY row_number() OVER (PARTITION BY item_id, version_no
                               ORDER BY registered_at DESC NULLS LAST, item_code, item_name) = 1
    UNION ALL
    SELECT item_id, 0, item_code, item_name FROM item_master
)
SELECT item_id, version_no AS from_version, lead(version_no) OVER item AS to_version,
       item_code AS old_code, lead(item_code) OVER item AS new_code,
       item_name AS old_name, lead(item_name) OVER item AS new_name
FROM timeline
WINDOW item AS (PARTITION BY item_id ORDER BY version_no = 0, version_no)
QUALIFY to_version IS NOT NULL
    AND (old_code IS DISTINCT FROM new_code OR old_name IS DISTINCT FROM new_name)
