-- Typed, unrepaired balances payloads.
-- uses: records
WITH located AS (
    SELECT
        *,
        doc -> 'data' AS body,
        short_family = 'funds' AS is_fund,
        short_family IN ('bank', 'credit', 'treasure') AS is_bond,
        if(short_family <> 'variable', body, NULL) AS taxed,
        if(short_family IN ('bank', 'credit'), body, NULL) AS private_bond,
        if(short_family = 'credit', body, NULL) AS credit,
        body -> CASE short_family
            WHEN 'funds' THEN 'quotaGrossPriceValue'
            WHEN 'variable' THEN 'closingPrice'
            ELSE 'updatedUnitPrice'
        END AS quoted,
        taxed -> if(is_fund, 'incomeTaxProvision', 'incomeTax') AS income_tax,
        taxed -> if(is_fund, 'financialTransactionTaxProvision', 'financialTransactionTax')
            AS transaction_tax,
        body -> if(is_fund, 'blockedAmount', 'blockedBalance') AS blocked,
        if(is_bond, json_extract(body, 'purchaseUnitPrice'), NULL) AS purchase,
        CASE WHEN is_bond
            AND regexp_full_match(body ->> 'referenceDateTime', '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ')
            THEN try_strptime(body ->> 'referenceDateTime', '%Y-%m-%dT%H:%M:%SZ') END AS valued_at
    FROM records
    WHERE record_kind = 'balances'
)
SELECT
    product_family, snapshot_id, investment_id, snapshot_created_at, institution_id,
    institution_name, party_id, account_id, connection_id, ingested_at,
    valued_at AS reference_datetime,
    if(
        is_bond,
        valued_at::DATE,
        try_cast(regexp_extract(body ->> 'referenceDate', '^\d{4}-\d\d-\d\d$') AS DATE)
    ) AS reference_date,
    try_cast(body ->> if(is_fund, 'quotaQuantity', 'quantity') AS DECIMAL(25, 10)) AS quantity,
    try_cast(if(short_family = 'variable', body ->> 'priceFactor', NULL) AS DECIMAL(25, 10))
        AS price_factor,
    try_cast(quoted ->> 'amount' AS DECIMAL(25, 10)) AS price,
    quoted ->> 'currency' AS price_currency,
    try_cast(body ->> '$.grossAmount.amount' AS DECIMAL(25, 10)) AS gross_amount,
    body ->> '$.grossAmount.currency' AS gross_amount_currency,
    try_cast(taxed ->> '$.netAmount.amount' AS DECIMAL(25, 10)) AS net_amount,
    taxed ->> '$.netAmount.currency' AS net_amount_currency,
    try_cast(income_tax ->> 'amount' AS DECIMAL(25, 10)) AS income_tax_amount,
    income_tax ->> 'currency' AS income_tax_amount_currency,
    try_cast(transaction_tax ->> 'amount' AS DECIMAL(25, 10)) AS financial_transaction_tax_amount,
    transaction_tax ->> 'currency' AS financial_transaction_tax_amount_currency,
    try_cast(blocked ->> 'amount' AS DECIMAL(25, 10)) AS blocked_amount,
    blocked ->> 'currency' AS blocked_amount_currency,
    try_cast(purchase ->> 'amount' AS DECIMAL(25, 10)) AS purchase_unit_price,
    purchase ->> 'currency' AS purchase_unit_price_currency,
    try_cast(credit ->> '$.fine.amount' AS DECIMAL(25, 10)) AS fine_amount,
    credit ->> '$.fine.currency' AS fine_amount_currency,
    try_cast(credit ->> '$.latePayment.amount' AS DECIMAL(25, 10)) AS late_payment_amount,
    credit ->> '$.latePayment.currency' AS late_payment_amount_currency,
    try_cast(private_bond ->> 'preFixedRate' AS DECIMAL(12, 6)) AS pre_fixed_rate,
    try_cast(private_bond ->> 'postFixedIndexerPercentage' AS DECIMAL(12, 6))
        AS post_fixed_indexer_percentage
FROM located
