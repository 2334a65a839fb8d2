-- uses: ranked_assets
SELECT * FROM ranked_assets WHERE priority_rank > 1
