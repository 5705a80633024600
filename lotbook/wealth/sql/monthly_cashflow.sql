-- Money in and out per customer, month and category.
-- uses: fct_movements
SELECT
    party_id,
    date_trunc('month', transaction_date)::DATE AS month,
    ifnull(movement_categories.category, 'other') AS category,
    currency,
    count(*) AS movement_count,
    ifnull(sum(gross_amount) FILTER (movement_type = 'ENTRADA'), 0) AS amount_in,
    ifnull(sum(gross_amount) FILTER (movement_type = 'SAIDA'), 0) AS amount_out
FROM fct_movements
LEFT JOIN movement_categories USING (transaction_type)
GROUP BY ALL
