-- uses: stored_members
WITH lines AS (
    SELECT * FROM catalog_rows WHERE kind || group_code || class_code || family_code IS NOT NULL
), listed_groups AS (
    SELECT kind, group_code, first(group_name ORDER BY row_no) AS name,
           (SELECT min(s.group_id) FROM item_group s
            WHERE s.kind = l.kind AND s.group_code = l.group_code) AS stored
    FROM lines l GROUP BY kind, group_code
), g AS (
    SELECT *, coalesce(stored, (SELECT coalesce(max(group_id), 1) FROM item_group)
                  + row_number() OVER (PARTITION BY stored ORDER BY kind, group_code)) AS group_id
    FROM listed_groups
), listed_classes AS (
    SELECT g.group_id, l.class_code, first(class_name ORDER BY row_no) AS name,
           (SELECT min(s.class_id) FROM item_class s
            WHERE s.group_id = g.group_id AND s.class_code = l.class_code) AS stored
    FROM lines l JOIN g USING (kind, group_code) GROUP BY g.group_id, l.class_code
), c AS (
    SELECT *, coalesce(stored, (SELECT coalesce(max(class_id), 1) FROM item_class)
                  + row_number() OVER (PARTITION BY stored ORDER BY group_id, class_code))
                  AS class_id
    FROM listed_classes
), listed_families AS (
    SELECT c.class_id, l.family_code, first(family_name ORDER BY row_no) AS name,
           (SELECT min(s.family_id) FROM item_family s
            WHERE s.class_id = c.class_id AND s.family_code = l.family_code) AS stored
    FROM lines l JOIN g USING (kind, group_code) JOIN c USING (group_id, class_code)
    GROUP BY c.class_id, l.family_code
), f AS (
    SELECT *, coalesce(stored, (SELECT coalesce(max(family_id), 1) FROM item_family)
                  + row_number() OVER (PARTITION BY stored ORDER BY class_id, family_code)) AS id
    FROM listed_families
), listed AS (
    SELECT 'item_group' AS table_name, group_id AS record_id, group_code AS code, name,
           CAST(NULL AS BIGINT) AS parent, stored FROM g
    UNION ALL SELECT 'item_class', class_id, class_code, name, group_id, stored FROM c
    UNION ALL SELECT 'item_family', id, family_code, name, class_id, stored FROM f
)
SELECT table_name, record_id, member_code, coalesce(l.name, s.member_name) AS member_name,
       parent_id, active,
       CASE WHEN coalesce(l.name, s.member_name) IS DISTINCT FROM s.member_name THEN 'renamed'
            ELSE 'kept' END AS outcome
FROM stored_members s LEFT JOIN listed l USING (table_name, record_id)
UNION ALL
SELECT table_name, record_id, code, name, parent, true, 'inserted' FROM listed WHERE stored IS NULL
