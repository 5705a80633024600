-- Bank movements with lost dates taken from the latest purchase date of their id.
-- uses: canonical_transactions, canonical_lots
WITH purchases AS (
    SELECT DISTINCT ON (product_family, investment_id) product_family, investment_id, purchase_date
    FROM canonical_lots
    WHERE purchase_date IS NOT NULL
    ORDER BY (snapshot_created_at, snapshot_id) DESC
)
SELECT
    transaction_id, investment_id, movement_type, quantity,
    ifnull(moved.transaction_date, purchase_date) AS transaction_date,
    if(
        moved.transaction_date IS NULL,
        if(purchase_date IS NULL, 'missing', 'purchase_date'),
        'delivered'
    ) AS date_source
FROM canonical_transactions AS moved
LEFT JOIN purchases USING (product_family, investment_id)
WHERE product_family = 'bank_fixed_incomes'
