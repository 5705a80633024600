-- Each bond's indexer percentage with and without negative placeholders.
-- uses: admitted_bonds, dim_holding
WITH lots AS (SELECT *, post_fixed_indexer_percentage AS percentage FROM admitted_bonds)
SELECT
    product_family, holding_key,
    dim_holding.post_fixed_indexer_percentage AS percentage_shipped,
    last(percentage ORDER BY snapshot_created_at, percentage) FILTER (percentage >= 0)
        AS percentage_repaired,
    count(*) FILTER (percentage < 0) AS placeholder_lots,
    count(*) FILTER (percentage < 0) > 0 AS flagged
FROM lots
JOIN dim_holding USING (product_family, holding_key)
GROUP BY ALL
