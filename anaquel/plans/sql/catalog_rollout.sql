-- uses: csv_catalog_scan as catalog_rows, hierarchy_upsert, item_upsert, text_lexemes
WITH families AS (
    SELECT f.record_id AS family_id, f.member_code AS family_code, f.member_name AS family_name,
           f.parent_id AS class_id,
           if(f.outcome = 'inserted', g.member_code || c.member_code || f.member_code,
              s.family_prefix) AS family_prefix,
           f.active, f.outcome
    FROM hierarchy_upsert f
    LEFT JOIN item_family s ON s.family_id = f.record_id
    LEFT JOIN hierarchy_upsert c ON c.table_name = 'item_class' AND c.record_id = f.parent_id
    LEFT JOIN hierarchy_upsert g ON g.table_name = 'item_group' AND g.record_id = c.parent_id
    WHERE f.table_name = 'item_family'
), items AS (
    SELECT i.outcome, s.family_id AS old_family_id,
           if(i.item_code IS NULL, s.family_id, coalesce((
               SELECT min(family_id) FROM families
               WHERE family_prefix = left(i.item_code, -4) AND length(i.item_code) >= 4), 1))
               AS family_id
    FROM item_upsert i LEFT JOIN item_master s USING (item_id)
), counts AS (
    SELECT f.family_id, count(i.outcome) AS n_items,
           count(*) FILTER (i.outcome = 'inserted') AS n_inserted,
           count(*) FILTER (i.outcome = 'renamed') AS n_renamed,
           count(*) FILTER (i.outcome <> 'inserted' AND old_family_id IS DISTINCT FROM f.family_id)
               AS n_moved_in
    FROM families f LEFT JOIN items i USING (family_id)
    GROUP BY f.family_id
)
SELECT f.*,
       coalesce((SELECT list({'lexeme': lexeme, 'positions': positions} ORDER BY lexeme)
                 FROM text_lexemes
                 WHERE text = coalesce(family_code, '') || ' ' || coalesce(family_name, '')), [])
           AS search_vector,
       n_items, n_inserted, n_renamed, n_moved_in
FROM families f JOIN counts USING (family_id)
