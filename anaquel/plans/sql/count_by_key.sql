SELECT item_id, count(*) AS n_assets, count(*) FILTER (status = 'R') AS n_registered,
       count(*) FILTER (status = 'A') AS n_annulled
FROM assets
GROUP BY item_id
