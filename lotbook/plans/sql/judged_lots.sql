-- Canonical lots with their admission and flags.
-- uses: canonical_lots
WITH beside_siblings AS (
    SELECT
        *,
        if(natural_key IS NULL, 1, count(*) OVER siblings) AS group_size,
        group_size > 1 AND count(DISTINCT quantity) OVER siblings < 2 AS one_lot,
        one_lot AND count(DISTINCT gross_amount) OVER siblings > 1 AS disputed,
        coalesce(
            disputed AND group_size = 2 AND quantity > 0
                AND sum((gross_amount > 0)::INT) OVER siblings = 1,
            false
        ) AS resolvable,
        (min({'unvalued': gross_amount IS NULL, 'id': investment_id}) OVER siblings).id AS chosen,
        CASE
            WHEN coalesce(price_factor, 1) = 1 THEN price::DECIMAL(28, 13)
            WHEN price_factor <> 0 THEN (price / price_factor)::DECIMAL(28, 13)
        END AS lot_price
    FROM canonical_lots
    WINDOW siblings AS (PARTITION BY product_family, snapshot_id, account_id, natural_key)
)
SELECT
    *,
    coalesce(natural_key, investment_id) AS holding_key,
    CASE
        WHEN disputed AND NOT resolvable THEN 'quarantine'
        WHEN disputed AND gross_amount = 0 THEN 'reject_zero_duplicate'
        WHEN one_lot AND NOT disputed AND investment_id <> chosen THEN 'reject_duplicate'
        ELSE 'admit'
    END AS admission,
    resolvable AND gross_amount > 0 AS zero_copy_dropped,
    if(natural_key IS NULL, ['natural_key:missing'], [])
    || if(zero_copy_dropped, ['lot:zero_copy_dropped'], [])
    || [
        expected || ':missing'
        FOR expected IN CASE product_family
            WHEN 'bank_fixed_incomes' THEN
                ['isin_code', 'issuer_cnpj', 'issue_date', 'due_date', 'indexer', 'purchase_date']
            WHEN 'credit_fixed_incomes' THEN
                ['isin_code', 'debtor_cnpj', 'due_date', 'indexer', 'purchase_date']
            WHEN 'funds' THEN ['fund_cnpj', 'gross_amount', 'quota_quantity']
            WHEN 'treasure_titles' THEN ['product_name', 'isin_code', 'indexer', 'purchase_date']
            ELSE ['ticker', 'isin_code']
        END
        IF json_extract_string(to_json(lot), replace(expected, 'quota_', '')) IS NULL
    ]
    || if(net_amount - gross_amount > 0.01, ['net:above_gross'], [])
    || if(
        abs(gross_amount - quantity * lot_price) > 0.02
            AND abs(gross_amount - quantity * lot_price) * 200 > abs(gross_amount),
        ['gross:not_quantity_times_price'],
        []
    )
    || if(
        financial_transaction_tax_amount <> 0
            AND gross_amount - net_amount - ifnull(income_tax_amount, 0) BETWEEN -0.02 AND 0.02,
        ['financial_transaction_tax:placeholder'],
        []
    ) AS data_quality_flags
FROM beside_siblings AS lot
