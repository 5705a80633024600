-- Changes of quantity with no movement between the two valuation days.
-- uses: canonical_lots, canonical_transactions
WITH steps AS (
    SELECT
        product_family, snapshot_id, investment_id, account_id,
        lag(reference_date) OVER syncs AS prev_reference_date,
        reference_date,
        lag(quantity) OVER syncs AS prev_quantity,
        quantity
    FROM canonical_lots
    WHERE quantity IS NOT NULL AND reference_date IS NOT NULL
    WINDOW syncs AS (
        PARTITION BY product_family, investment_id ORDER BY snapshot_created_at, snapshot_id
    )
)
SELECT steps.*
FROM steps
ANTI JOIN canonical_transactions AS moved
    ON moved.product_family = steps.product_family AND moved.investment_id = steps.investment_id
        AND moved.quantity IS NOT NULL
        AND moved.transaction_date BETWEEN prev_reference_date AND reference_date
WHERE abs(steps.quantity - prev_quantity) >= 0.001
