-- The share of unprovable ledgers by number of movements.
-- uses: published_holdings, holding_replay
WITH holdings AS (
    SELECT DISTINCT
        product_family, account_id, holding_key,
        'movements:incomplete' IN data_quality_flags AS flagged
    FROM published_holdings
)
SELECT
    product_family, least(ifnull(n_movements, 0), 6) AS movement_bucket,
    count(*) AS holdings,
    count(*) FILTER (flagged) AS incomplete,
    count(*) FILTER (min_running_total < -0.001) AS negative_ledgers,
    count(*) FILTER (flagged) / count(*) AS incomplete_rate
FROM holdings
LEFT JOIN holding_replay USING (product_family, account_id, holding_key)
GROUP BY ALL
