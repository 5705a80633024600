-- Receipts dated with a placeholder, and the clues to their real date.
-- uses: receipts, latest_lot_balances, stage_position_details
WITH purchases AS (
    SELECT DISTINCT product_family, investment_id
    FROM stage_position_details
    WHERE purchase_date::TEXT NOT IN ('0001-01-01', '1970-01-01')
)
SELECT
    product_family,
    count(*) AS lost_receipts,
    count(DISTINCT investment_id) AS lots,
    count(*) FILTER (abs(quantity - balance_quantity) < 0.000000001) AS quantity_equals_balance,
    count(DISTINCT purchases.investment_id) AS recoverable_lots
FROM receipts
LEFT JOIN latest_lot_balances USING (product_family, investment_id)
LEFT JOIN purchases USING (product_family, investment_id)
WHERE lost
GROUP BY ALL
