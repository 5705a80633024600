-- Each holding's movements added up. The window's frame takes in all movements of the same day.
-- uses: fct_movements
WITH booked AS (
    SELECT
        *,
        ifnull(quantity, 0) * if(movement_type = 'ENTRADA', 1, -1) AS effect,
        ifnull(transaction_date, if(movement_type = 'SAIDA', '9999-12-31', '1970-01-01')::DATE)
            AS booked_on,
        sum(effect) OVER (PARTITION BY product_family, account_id, holding_key ORDER BY booked_on)
            AS closing
    FROM fct_movements
)
SELECT
    product_family, account_id, holding_key,
    sum(effect) AS replay_quantity,
    min(closing) AS min_running_total,
    count(*) AS n_movements,
    count(quantity) AS n_qty_receipts,
    min(closing) < -0.001 OR count(quantity) = 0 AS incomplete
FROM booked
GROUP BY ALL
