-- Typed, unrepaired detail payloads.
-- uses: records
WITH scoped AS (
    SELECT
        *,
        doc -> 'data' AS anyone,
        if(short_family IN ('bank', 'credit', 'variable'), anyone, NULL) AS issued,
        if(short_family IN ('bank', 'credit'), anyone, NULL) AS private_bond,
        if(short_family IN ('bank', 'credit', 'treasure'), anyone, NULL) AS bond,
        if(short_family IN ('credit', 'treasure'), anyone, NULL) AS coupon_bond,
        if(short_family = 'credit', anyone, NULL) AS credit,
        if(short_family = 'funds', anyone, NULL) AS fund,
        '^\d{4}-\d\d-\d\d$' AS iso_day
    FROM records
    WHERE record_kind = 'detail'
)
SELECT
    product_family, snapshot_id, investment_id, snapshot_created_at, institution_id,
    institution_name, party_id, account_id, connection_id, ingested_at,
    issued ->> 'issuerInstitutionCnpjNumber' AS issuer_cnpj,
    anyone ->> 'isinCode' AS isin_code,
    private_bond ->> 'investmentType' AS product_type,
    try_cast(private_bond ->> '$.issueUnitPrice.amount' AS DECIMAL(25, 10)) AS issue_unit_price,
    private_bond ->> '$.issueUnitPrice.currency' AS issue_unit_price_currency,
    try_cast(regexp_extract(private_bond ->> 'issueDate', iso_day) AS DATE) AS issue_date,
    private_bond ->> 'clearingCode' AS clearing_code,
    try_cast(regexp_extract(private_bond ->> 'gracePeriodDate', iso_day) AS DATE)
        AS grace_period_date,
    private_bond ->> '$.remuneration.rateType' AS rate_type,
    try_cast(regexp_extract(bond ->> 'dueDate', iso_day) AS DATE) AS due_date,
    try_cast(regexp_extract(bond ->> 'purchaseDate', iso_day) AS DATE) AS purchase_date,
    try_cast(bond ->> '$.remuneration.preFixedRate' AS DECIMAL(12, 6)) AS pre_fixed_rate,
    try_cast(bond ->> '$.remuneration.postFixedIndexerPercentage' AS DECIMAL(12, 6))
        AS post_fixed_indexer_percentage,
    bond ->> '$.remuneration.indexer' AS indexer,
    bond ->> '$.remuneration.indexerAdditionalInfo' AS indexer_additional_info,
    bond ->> '$.remuneration.ratePeriodicity' AS rate_periodicity,
    bond ->> '$.remuneration.calculation' AS calculation,
    credit ->> 'debtorCnpjNumber' AS debtor_cnpj,
    credit ->> 'debtorName' AS debtor_name,
    credit ->> 'taxExemptProduct' AS tax_exempt,
    coupon_bond ->> 'voucherPaymentIndicator' AS voucher_payment_indicator,
    coupon_bond ->> 'voucherPaymentPeriodicity' AS voucher_payment_periodicity,
    coupon_bond ->> 'voucherPaymentPeriodicityAdditionalInfo'
        AS voucher_payment_periodicity_additional_info,
    fund ->> 'name' AS fund_name,
    fund ->> 'cnpjNumber' AS fund_cnpj,
    fund ->> 'anbimaCategory' AS anbima_category,
    fund ->> 'anbimaClass' AS anbima_class,
    fund ->> 'anbimaSubclass' AS anbima_subclass,
    if(short_family = 'treasure', anyone ->> 'productName', NULL) AS product_name,
    if(short_family = 'variable', anyone ->> 'ticker', NULL) AS ticker
FROM scoped
