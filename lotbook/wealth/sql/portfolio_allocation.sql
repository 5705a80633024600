-- The spread of the money synced in the first half of October 2025.
-- uses: published_holdings
WITH held AS (
    SELECT *
    FROM published_holdings
    WHERE snapshot_created_at >= '2025-10-01' AND snapshot_created_at < '2025-10-16'
    QUALIFY (snapshot_created_at, snapshot_id)
        = max((snapshot_created_at, snapshot_id)) OVER (PARTITION BY account_id, product_family)
)
SELECT
    institution_id, product_family, currency,
    count(DISTINCT party_id) AS customer_count,
    count(*) AS holding_count,
    sum(held.gross_amount)::TEXT::DOUBLE AS gross_amount,
    sum(held.gross_amount)::TEXT::DOUBLE / nullif(
        sum(sum(held.gross_amount)) OVER (PARTITION BY institution_id, currency), 0
    )::TEXT::DOUBLE AS share
FROM held
GROUP BY institution_id, product_family, currency
