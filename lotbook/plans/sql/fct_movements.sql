-- The movement ledger without reissued copies.
-- uses: judged_movements
SELECT
    transaction_date, ingested_at, party_id, account_id, institution_id, institution_name,
    product_family, transaction_id, holding_key, investment_id, movement_type, transaction_type,
    transaction_type_additional_info,
    COLUMNS('^(quantity|gross_amount|net_amount)$')::DECIMAL(38, 10),
    currency,
    if(transaction_date IS NULL, ['transaction_date:missing'], [])
        || if(reissued, ['transaction_id:reissued'], []) AS data_quality_flags
FROM judged_movements
WHERE NOT (reissued AND investment_id <> kept_investment_id)
