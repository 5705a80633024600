-- Balances frozen at the first trade, per family.
-- uses: stage_position_balances, lot_replay_verdicts, families
WITH ids AS (
    SELECT
        product_family, investment_id,
        count(DISTINCT quantity) AS quantities,
        count(DISTINCT price) AS prices
    FROM stage_position_balances
    GROUP BY ALL
), compared AS (
    SELECT *, abs(balance_quantity - first_quantity) < 0.000000001 AS frozen
    FROM ids
    LEFT JOIN lot_replay_verdicts USING (product_family, investment_id)
)
SELECT
    product_family,
    count(investment_id) AS lots,
    count(*) FILTER (quantities > 1) AS quantity_changes,
    count(*) FILTER (prices > 1) AS price_changes,
    count(verdict) AS compared_lots,
    count(*) FILTER (frozen) AS frozen_at_first_receipt,
    count(*) FILTER (frozen AND n_qty_receipts >= 2) AS frozen_despite_later_receipts,
    (
        ((2000 * frozen_at_first_receipt + compared_lots) // nullif(2 * compared_lots, 0)) * 0.1
    )::DECIMAL(4, 1) AS frozen_pct
FROM families
LEFT JOIN compared USING (product_family)
GROUP BY product_family
