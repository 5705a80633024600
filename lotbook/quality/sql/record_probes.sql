-- One row per record and plausibility probe that it hits.
-- uses: stage_position_balances, stage_transactions
WITH staged AS (
    SELECT 'balances' AS record_kind, * FROM stage_position_balances
    UNION ALL BY NAME
    SELECT 'transaction' AS record_kind, * FROM stage_transactions
), hits AS (
    SELECT 'negative_amount' AS probe, *
    FROM staged
    WHERE least(gross_amount, transaction_amount) < 0
    UNION ALL
    SELECT 'future_dated', * FROM staged WHERE transaction_date > snapshot_created_at::DATE
    UNION ALL
    SELECT 'value_without_quantity', *
    FROM staged
    WHERE record_kind = 'balances' AND quantity = 0 AND gross_amount > 0
)
SELECT
    probe, product_family, record_kind, snapshot_id, investment_id, ingested_at, transaction_id,
    transaction_date, quantity, gross_amount
FROM hits
