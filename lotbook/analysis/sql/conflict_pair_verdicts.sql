-- Pairs of a fossil and a live id, compared by their first and last trades.
-- uses: grouped_lots, stage_transactions
WITH members AS (
    SELECT
        *,
        avg(if(gross_amount = 0, 1, 0)) OVER (PARTITION BY product_family, investment_id) > 0.5
            AS is_fossil
    FROM grouped_lots
    WHERE subclass = 'conflict'
), trades AS (
    SELECT
        product_family, investment_id,
        min(transaction_date) AS opened,
        max(transaction_date) AS latest
    FROM stage_transactions
    WHERE transaction_type IN (
        'APLICACAO', 'RESGATE', 'COMPRA', 'VENDA', 'VENCIMENTO', 'AMORTIZACAO',
        'TRANSFERENCIA_CUSTODIA', 'TRANSFERENCIA_TITULARIDADE'
    )
    GROUP BY ALL
), dated AS (
    SELECT * FROM members LEFT JOIN trades USING (product_family, investment_id) WHERE n_ids = 2
)
SELECT
    product_family,
    fossil.investment_id AS fossil_id,
    live.investment_id AS live_id,
    count(*) AS n_syncs,
    ifnull(fossil.opened = live.opened, false) AS shared_origin,
    fossil.latest AS fossil_last_date,
    live.latest AS live_last_date,
    ifnull(fossil.latest > live.latest, false) AS fossil_more_recent
FROM dated AS fossil
JOIN dated AS live USING (product_family, snapshot_id, account_id, raw_key)
WHERE fossil.is_fossil AND NOT live.is_fossil
GROUP BY ALL
