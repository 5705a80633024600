-- The streamed transactions end up as the batch build's.
-- uses: canonical_transactions
SELECT
    product_family, transaction_id, snapshot_id, investment_id, account_id, payload_source,
    ingested_at, transaction_date, movement_type, transaction_type, quantity, gross_amount, currency
FROM canonical_transactions
