-- Holdings whose currency differs from the last one stated.
-- uses: summed_lots
SELECT
    product_family, snapshot_id, account_id, holding_key, snapshot_created_at,
    lag(snapshot_id) OVER syncs AS prev_snapshot_id,
    lag(currency) OVER syncs AS prev_currency,
    currency
FROM summed_lots
WHERE currency IS NOT NULL
WINDOW syncs AS (
    PARTITION BY product_family, account_id, holding_key ORDER BY snapshot_created_at, snapshot_id
)
QUALIFY prev_currency <> currency
