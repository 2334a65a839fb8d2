-- uses: compose_codes
SELECT family_prefix,
       (SELECT coalesce(max(family_id), 1) FROM item_family)
           + row_number() OVER (ORDER BY family_prefix) AS family_id
FROM (SELECT family_prefix FROM compose_codes EXCEPT SELECT family_prefix FROM item_family)
WHERE family_prefix IS NOT NULL
