-- uses: resolved_requests
WITH counted AS (
    SELECT *, (SELECT count(*) FROM resolved_requests r WHERE r.item_id = i.item_id) AS n_requests
    FROM item_master i
)
SELECT item_id, CASE WHEN activated THEN 1 ELSE active END AS active,
       CASE WHEN NOT activated THEN annul_reason END AS annul_reason,
       CASE WHEN NOT activated THEN annulled_at END AS annulled_at,
       CASE WHEN NOT activated THEN annulled_by END AS annulled_by, n_requests, activated
FROM (SELECT *, n_requests > 0 AND active IS DISTINCT FROM 1 AS activated FROM counted)
