-- uses: resolved_requests
SELECT stripped_code, count(*) AS n_requests
FROM resolved_requests
WHERE stripped_code <> '' AND item_id IS NULL
GROUP BY stripped_code
