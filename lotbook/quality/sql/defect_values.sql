-- One row per record and failed warning check, with the offending value.
-- uses: stage_position_details, stage_position_balances, stage_transactions, allowed_values
WITH staged AS (
    SELECT 'detail' AS record_kind, * FROM stage_position_details
    UNION ALL BY NAME
    SELECT 'balances' AS record_kind, * FROM stage_position_balances
    UNION ALL BY NAME
    SELECT 'transaction' AS record_kind, * FROM stage_transactions
), described AS (
    SELECT
        product_family, record_kind, snapshot_id, investment_id, ingested_at, institution_id,
        institution_name, transaction_id, snapshot_created_at, issue_date, due_date,
        net_amount - gross_amount > 0.01 AS net_too_high,
        nullif(abs(ifnull(price_factor, 1)), 0) AS shares,
        abs(gross_amount * ifnull(price_factor, 1) - quantity * price) AS gap,
        gap > 0.02 * shares AND 200 * gap > abs(gross_amount) * shares AS gross_off,
        string_split(
            CASE if(record_kind = 'detail', product_family, NULL)
                WHEN 'bank_fixed_incomes' THEN
                    'issuer_cnpj product_type issue_unit_price issue_unit_price_currency '
                    || 'issue_date grace_period_date due_date purchase_date indexer'
                WHEN 'credit_fixed_incomes' THEN
                    'product_type issue_unit_price issue_unit_price_currency issue_date '
                    || 'due_date purchase_date indexer tax_exempt voucher_payment_indicator'
                WHEN 'funds' THEN 'fund_name fund_cnpj'
                WHEN 'treasure_titles' THEN
                    'isin_code due_date purchase_date indexer rate_periodicity calculation '
                    || 'voucher_payment_indicator product_name'
                WHEN 'variable_incomes' THEN 'isin_code ticker'
            END,
            ' '
        ) AS required,
        to_json(staged)::MAP(TEXT, TEXT) AS cells
    FROM staged
), cells AS (
    SELECT * EXCLUDE (cells), unnest(map_keys(cells)) AS field, unnest(map_values(cells)) AS value
    FROM described
)
SELECT
    product_family, record_kind,
    unnest(
        if(value IS NULL AND list_contains(required, cells.field), ['required'], [])
        || if(NOT list_contains(allowed, value), ['enum'], [])
        || if(
            NOT regexp_full_match(value, '\d{14}') AND (
                cells.field IN ('debtor_cnpj', 'fund_cnpj')
                OR cells.field = 'issuer_cnpj' AND product_family <> 'credit_fixed_incomes'
            ),
            ['cnpj_form'],
            []
        )
        || if(
            cells.field = 'isin_code' AND NOT regexp_full_match(value, '[A-Z]{2}[A-Z0-9]{9}[0-9]')
                AND product_family IN ('treasure_titles', 'variable_incomes'),
            ['isin_form'],
            []
        )
        || if(
            cells.field = 'purchase_date' AND value = '0001-01-01'
                OR cells.field = 'transaction_date' AND value = '1970-01-01',
            ['placeholder_date'],
            []
        )
        || if(
            cells.field = 'purchase_date' AND value <> '0001-01-01' AND value < issue_date::TEXT,
            ['before_issue'],
            []
        )
        || if(
            cells.field IN ('issue_date', 'purchase_date') AND value > due_date::TEXT,
            ['after_due'],
            []
        )
        || if(
            record_kind = 'balances' AND cells.field = 'net_amount' AND net_too_high,
            ['net_above_gross'],
            []
        )
        || if(
            record_kind = 'balances' AND cells.field = 'gross_amount' AND gross_off,
            ['gross_mismatch'],
            []
        )
    ) AS check_name,
    cells.field, snapshot_id, investment_id, ingested_at, institution_id, institution_name,
    transaction_id, snapshot_created_at, value
FROM cells
LEFT JOIN allowed_values AS lists
    ON lists.field = cells.field AND ifnull(only_family, product_family) = product_family
WHERE value IS NOT NULL OR list_contains(required, cells.field)
