SELECT *, CAST(1 AS BIGINT) AS family_id FROM assets
