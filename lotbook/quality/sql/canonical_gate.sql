-- The checks on the canonical layer, from one verdict per checked row and check.
-- uses: judged_lots, canonical_transactions, summed_lots, allowed_values, families
WITH lot_verdicts AS (
    SELECT
        product_family,
        row_number() OVER (PARTITION BY product_family, snapshot_id, investment_id) = 2 AS lot_key,
        snapshot_id IS NULL OR investment_id IS NULL OR ingested_at IS NULL OR admission IS NULL
            OR data_quality_flags IS NULL AS lot_required,
        admission NOT IN ('admit', 'reject_duplicate', 'reject_zero_duplicate', 'quarantine')
            AS admission_enum,
        NOT regexp_full_match(issuer_cnpj, '\d{14}') OR NOT regexp_full_match(debtor_cnpj, '\d{14}')
            OR NOT regexp_full_match(fund_cnpj, '\d{14}') AS cnpj_clean,
        purchase_date = DATE '0001-01-01' AS purchase_date_clean,
        indexer NOT IN (SELECT unnest(allowed) FROM allowed_values WHERE field = 'indexer')
            AS indexer_enum
    FROM judged_lots
), verdicts AS (
    SELECT *
    FROM lot_verdicts
    UNPIVOT INCLUDE NULLS (failed FOR check_name IN (COLUMNS(* EXCLUDE (product_family))))
    UNION ALL
    SELECT
        product_family, 'transaction_key',
        row_number() OVER (PARTITION BY product_family, transaction_id) = 2
    FROM canonical_transactions
    UNION ALL
    SELECT
        product_family, 'holding_key',
        row_number() OVER (PARTITION BY product_family, snapshot_id, account_id, holding_key) = 2
    FROM summed_lots
), expected AS (
    SELECT
        product_family,
        unnest([
            'lot_key', 'transaction_key', 'holding_key', 'lot_required', 'admission_enum',
            'cnpj_clean', 'purchase_date_clean', 'indexer_enum'
        ]) AS check_name
    FROM families
)
SELECT
    product_family, check_name,
    count(*) FILTER (failed) AS failures,
    count(verdicts.check_name) AS rows_checked,
    if(failures > 0, 'error', 'pass') AS status
FROM expected
LEFT JOIN verdicts USING (product_family, check_name)
GROUP BY product_family, check_name
