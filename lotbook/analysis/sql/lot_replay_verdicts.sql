-- Each id's balance against its ledger. The windows take in all receipts of the same day.
-- uses: receipts, latest_lot_balances
WITH booked AS (
    SELECT
        *,
        CASE
            WHEN NOT lost THEN transaction_date
            ELSE if(movement_type = 'SAIDA', '9999-12-31', '1970-01-01')::DATE
        END AS best_day,
        sum(effect) OVER (lot ORDER BY transaction_date NULLS LAST) AS at_face_value,
        sum(effect) OVER (lot ORDER BY best_day) AS at_best
    FROM receipts
    WINDOW lot AS (PARTITION BY product_family, investment_id)
)
SELECT
    product_family, investment_id, balance_quantity,
    any_value(quantity ORDER BY transaction_date NULLS LAST, transaction_id) AS first_quantity,
    count(quantity) AS n_qty_receipts,
    sum(effect) AS replay_quantity,
    min(at_face_value) AS min_face_value,
    min(at_best) AS min_best_case,
    min(best_day) FILTER (at_best < -0.001) AS first_negative_day,
    CASE
        WHEN min_best_case < -0.001 THEN 'movements:incomplete'
        WHEN abs(balance_quantity - replay_quantity) < 0.001 THEN 'verified'
        ELSE 'stale:quantity'
    END AS verdict
FROM booked
JOIN latest_lot_balances USING (product_family, investment_id)
GROUP BY product_family, investment_id, balance_quantity
HAVING n_qty_receipts > 0
