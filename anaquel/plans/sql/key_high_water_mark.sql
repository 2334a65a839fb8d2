-- uses: table_keys
SELECT table_name, coalesce(max(id), 1) AS high_water_mark, high_water_mark + 1 AS next_id,
       count(id) AS n_rows
FROM unnest(['item_group', 'item_class', 'item_family', 'item_master', 'assets']) t(table_name)
LEFT JOIN table_keys USING (table_name)
GROUP BY table_name
