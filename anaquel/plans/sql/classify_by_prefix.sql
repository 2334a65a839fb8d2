-- uses: code_prefix
SELECT i.item_id, i.family_id AS previous_family_id,
       CASE WHEN i.item_code IS NULL THEN i.family_id ELSE coalesce(min(f.family_id), 1) END
           AS family_id,
       CASE WHEN i.item_code IS NULL THEN 'null_code'
            WHEN length(i.item_code) < 4 THEN 'short_code'
            WHEN count(f.family_id) = 0 THEN 'unmatched'
            WHEN count(f.family_id) = 1 THEN 'matched'
            ELSE 'ambiguous' END AS match_status
FROM item_master i
JOIN code_prefix p USING (item_id)
LEFT JOIN item_family f ON f.family_prefix = p.code_prefix
GROUP BY i.item_id, i.family_id, i.item_code
