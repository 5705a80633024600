-- Every id's receipts with the running quantity.
-- uses: receipts
SELECT
    product_family, investment_id, transaction_id,
    row_number() OVER ledger AS line_number,
    transaction_date, movement_type, transaction_type, quantity, times_delivered,
    sum(effect) OVER ledger AS running_total
FROM receipts
WINDOW ledger AS (
    PARTITION BY product_family, investment_id ORDER BY transaction_date NULLS LAST, transaction_id
)
