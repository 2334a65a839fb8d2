-- uses: distinct_members
WITH recoded AS (
    SELECT * REPLACE (
        CASE item_kind WHEN 'SUMINISTROS' THEN 'SU' WHEN 'ACTIVOS FIJOS' THEN 'AF'
             ELSE item_kind END AS item_kind)
    FROM distinct_members
)
SELECT 1 + row_number() OVER (ORDER BY r.kind, r.group_code, r.group_name, r.item_kind) AS group_id,
       coalesce(group_code, '') AS group_code, coalesce(group_name, '') AS group_name,
       coalesce(kind, '') AS kind, coalesce(item_kind, '') AS item_kind, true AS active
FROM recoded r
UNION ALL
SELECT 1, '00', 'SIN GRUPO', ' SIN TIPO', '', true
