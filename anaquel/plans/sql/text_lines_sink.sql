-- uses: compose_codes
SELECT regexp_replace(item_label, '[\r\n]', ' ', 'g') AS line_text
FROM compose_codes
WHERE item_label IS NOT NULL
