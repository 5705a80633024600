-- Whether each balance equals its quantity times unit price within 0.02%.
-- Both sides are multiplied by the price factor, which keeps the comparison exact.
-- uses: stage_position_balances
WITH balances AS (
    SELECT DISTINCT *, nullif(ifnull(price_factor, 1), 0) AS shares FROM stage_position_balances
)
SELECT
    product_family, snapshot_id, investment_id, ingested_at, quantity, gross_amount,
    (quantity * price)::TEXT::DOUBLE / shares AS quantity_times_price,
    if(
        5000 * abs(gross_amount * shares - quantity * price) <= quantity * price * sign(shares),
        'pass',
        'FAIL'
    ) AS arithmetic_check
FROM balances
