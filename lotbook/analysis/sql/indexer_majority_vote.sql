-- Each bond's indexer by majority of its lots.
-- uses: admitted_bonds, dim_holding
WITH winners AS (
    SELECT
        product_family, holding_key, indexer,
        count(*) AS votes,
        sum(count(*)) OVER bond AS total_votes,
        count(*) OVER bond AS n_indexers
    FROM admitted_bonds
    WHERE indexer IS NOT NULL
    GROUP BY product_family, holding_key, indexer
    WINDOW bond AS (PARTITION BY product_family, holding_key)
    QUALIFY row_number() OVER (bond ORDER BY (count(*), max(snapshot_created_at), indexer) DESC) = 1
)
SELECT
    product_family, holding_key, winners.indexer,
    ifnull(COLUMNS('votes|n_indexers'), 0)::BIGINT,
    dim_holding.indexer AS indexer_shipped,
    if(winners.n_indexers > 1, ['indexer:unstable'], []) AS data_quality_flags
FROM dim_holding
LEFT JOIN winners USING (product_family, holding_key)
WHERE product_family NOT IN ('funds', 'variable_incomes')
