-- Quarantined lots with their rivals, redemptions and fate in the next sync.
-- uses: judged_lots, fct_movements
WITH syncs AS (
    SELECT
        product_family, account_id, snapshot_id,
        lead(snapshot_id) OVER (
            PARTITION BY product_family, account_id ORDER BY max(snapshot_created_at), snapshot_id
        ) AS next_snapshot_id
    FROM judged_lots
    GROUP BY product_family, account_id, snapshot_id
), lot_groups AS (
    SELECT
        product_family, snapshot_id, account_id, natural_key,
        list(investment_id ORDER BY investment_id) AS ids,
        list(admission) AS verdicts
    FROM judged_lots
    GROUP BY ALL
), cases AS (
    SELECT *
    FROM judged_lots
    JOIN lot_groups USING (product_family, snapshot_id, account_id, natural_key)
    JOIN syncs USING (product_family, account_id, snapshot_id)
    WHERE admission = 'quarantine'
)
SELECT
    lot.product_family, lot.snapshot_id, lot.investment_id, lot.account_id, lot.natural_key,
    lot.quantity, lot.gross_amount, lot.ids AS group_ids,
    (
        SELECT count(sale.quantity)
        FROM fct_movements AS sale
        WHERE sale.product_family = lot.product_family AND sale.account_id = lot.account_id
            AND sale.holding_key = lot.natural_key AND sale.movement_type = 'SAIDA'
    ) AS redemptions,
    next_snapshot_id,
    CASE
        WHEN next_snapshot_id IS NULL THEN 'no_later_sync'
        WHEN later.ids IS NULL THEN 'absent'
        WHEN 'quarantine' IN later.verdicts THEN 'still_quarantined'
        ELSE 'readmitted'
    END AS outcome
FROM cases AS lot
LEFT JOIN lot_groups AS later
    ON later.product_family = lot.product_family AND later.account_id = lot.account_id
        AND later.natural_key = lot.natural_key AND later.snapshot_id = next_snapshot_id
