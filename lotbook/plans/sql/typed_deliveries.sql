-- Typed, unrepaired movement payloads, each with its text.
-- uses: records
WITH located AS (
    SELECT
        *,
        short_family = 'funds' AS is_fund,
        if(is_fund, doc, NULL) AS fund,
        if(short_family = 'variable', doc, NULL) AS equity,
        if(short_family <> 'variable', doc, NULL) AS taxed,
        if(short_family IN ('bank', 'credit', 'treasure'), doc, NULL) AS bond,
        if(short_family IN ('bank', 'credit'), doc, NULL) AS private_bond,
        doc ->> if(is_fund, 'transactionConversionDate', 'transactionDate') AS date_text,
        doc ->> if(is_fund, 'transactionQuotaQuantity', 'transactionQuantity') AS quantity_text,
        doc -> if(is_fund, 'transactionQuotaPrice', 'transactionUnitPrice') AS quoted,
        doc -> if(short_family = 'variable', 'transactionValue', 'transactionGrossValue') AS gross
    FROM records
    WHERE record_kind = 'transaction'
)
SELECT
    product_family, snapshot_id, investment_id, snapshot_created_at, institution_id,
    institution_name, party_id, account_id, connection_id, ingested_at, payload_source,
    doc ->> 'transactionId' AS transaction_id,
    doc ->> 'type' AS movement_type,
    doc ->> 'transactionType' AS transaction_type,
    doc ->> 'transactionTypeAdditionalInfo' AS transaction_type_additional_info,
    try_cast(regexp_extract(date_text, '^\d{4}-\d\d-\d\d$') AS DATE) AS transaction_date,
    try_cast(quantity_text AS DECIMAL(25, 10)) AS quantity,
    try_cast(equity ->> 'priceFactor' AS DECIMAL(25, 10)) AS price_factor,
    try_cast(quoted ->> 'amount' AS DECIMAL(25, 10)) AS price,
    quoted ->> 'currency' AS price_currency,
    try_cast(gross ->> 'amount' AS DECIMAL(25, 10)) AS gross_amount,
    gross ->> 'currency' AS gross_amount_currency,
    try_cast(taxed ->> '$.transactionNetValue.amount' AS DECIMAL(25, 10)) AS net_amount,
    taxed ->> '$.transactionNetValue.currency' AS net_amount_currency,
    try_cast(taxed ->> '$.incomeTax.amount' AS DECIMAL(25, 10)) AS income_tax_amount,
    taxed ->> '$.incomeTax.currency' AS income_tax_amount_currency,
    try_cast(taxed ->> '$.financialTransactionTax.amount' AS DECIMAL(25, 10))
        AS financial_transaction_tax_amount,
    taxed ->> '$.financialTransactionTax.currency' AS financial_transaction_tax_amount_currency,
    try_cast(fund ->> '$.transactionValue.amount' AS DECIMAL(25, 10)) AS transaction_amount,
    fund ->> '$.transactionValue.currency' AS transaction_amount_currency,
    try_cast(fund ->> '$.transactionExitFee.amount' AS DECIMAL(25, 10)) AS exit_fee,
    fund ->> '$.transactionExitFee.currency' AS exit_fee_currency,
    try_cast(bond ->> 'remunerationTransactionRate' AS DECIMAL(12, 6)) AS remuneration_rate,
    try_cast(private_bond ->> 'indexerPercentage' AS DECIMAL(12, 6)) AS indexer_percentage,
    equity ->> 'brokerNoteId' AS broker_note_id,
    payload_text
FROM located
