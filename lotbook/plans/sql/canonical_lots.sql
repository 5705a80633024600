-- Repaired lots with their natural key.
-- uses: paired_payloads
WITH mended AS (
    SELECT
        *,
        if(product_family = 'funds', d.isin_code, nullif(trim(d.isin_code, ' '), '')) AS isin_code,
        nullif(regexp_extract(d.issuer_cnpj, '^(\d{14})(\.\d+)?$', 1), '') AS issuer_cnpj,
        nullif(regexp_extract(d.debtor_cnpj, '^(\d{14})(\.\d+)?$', 1), '') AS debtor_cnpj,
        nullif(regexp_extract(d.fund_cnpj, '^(\d{14})(\.\d+)?$', 1), '') AS fund_cnpj,
        nullif(trim(d.product_name, ' '), '') AS product_name,
        nullif(trim(d.ticker, ' '), '') AS ticker
    FROM paired_payloads
)
SELECT
    product_family, snapshot_id, investment_id, snapshot_created_at, institution_id,
    institution_name, party_id, account_id, connection_id, ingested_at,
    CASE product_family
        WHEN 'bank_fixed_incomes'
            THEN isin_code || '|' || issuer_cnpj || '|' || d.issue_date || '|' || d.due_date
        WHEN 'credit_fixed_incomes' THEN isin_code || '|' || debtor_cnpj || '|' || d.due_date
        ELSE coalesce(fund_cnpj, product_name, ticker)
    END AS natural_key,
    isin_code, issuer_cnpj, debtor_cnpj, d.debtor_name, fund_cnpj, d.fund_name, product_name,
    ticker, d.product_type,
    if(d.indexer = 'IPC-A', 'IPCA', d.indexer) AS indexer,
    d.pre_fixed_rate, d.post_fixed_indexer_percentage, d.issue_date, d.due_date,
    nullif(nullif(d.purchase_date, DATE '0001-01-01'), DATE '1970-01-01') AS purchase_date,
    b.reference_date, b.quantity, b.price, b.price_factor, b.gross_amount, b.net_amount,
    b.income_tax_amount, b.financial_transaction_tax_amount, b.blocked_amount,
    b.purchase_unit_price,
    b.gross_amount_currency AS currency
FROM mended
