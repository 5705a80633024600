-- The latest delivery of each movement.
-- uses: typed_deliveries
SELECT DISTINCT ON (product_family, transaction_id)
    product_family, transaction_id, snapshot_id, investment_id, snapshot_created_at,
    institution_id, institution_name, party_id, account_id, connection_id, ingested_at,
    payload_source, movement_type, transaction_type, transaction_type_additional_info,
    nullif(nullif(transaction_date, DATE '0001-01-01'), DATE '1970-01-01') AS transaction_date,
    price, quantity, gross_amount, net_amount, income_tax_amount,
    financial_transaction_tax_amount,
    gross_amount_currency AS currency
FROM typed_deliveries
WHERE transaction_id IS NOT NULL
ORDER BY (ingested_at, snapshot_id, payload_source, investment_id, payload_text) DESC
