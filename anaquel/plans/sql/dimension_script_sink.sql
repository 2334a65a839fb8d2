-- uses: family_dimension
WITH tuples AS (
    SELECT 'item_group' AS table_name, group_id AS tuple_no,
           [group_code, group_name, kind, item_kind] AS texts, '' AS parent
    FROM group_dimension
    UNION ALL
    SELECT 'item_class', class_id, [class_code, class_name], ', ' || group_id FROM class_dimension
    UNION ALL
    SELECT 'item_family', family_id, [family_code, family_prefix, family_name], ', ' || class_id
    FROM family_dimension
)
SELECT table_name, tuple_no,
       '(DEFAULT, ' || array_to_string(list_transform(texts,
           lambda t: coalesce('''' || replace(t, '''', '''''') || '''', 'NULL')), ', ')
           || parent || ')' AS tuple_text
FROM tuples
