-- Each conflicting lot against its id's previous sync.
-- uses: grouped_lots, delivered_lots
WITH earlier AS (
    SELECT
        product_family, snapshot_id, investment_id,
        lag(gross_amount) OVER (
            PARTITION BY product_family, investment_id ORDER BY snapshot_created_at, snapshot_id
        ) AS prev_gross
    FROM delivered_lots
    WHERE d IS NOT NULL AND b IS NOT NULL
)
SELECT
    product_family, snapshot_id, account_id, raw_key, investment_id, quantity, gross_amount,
    prev_gross,
    if(gross_amount = 0, 'zero', 'nonzero') AS side,
    if(prev_gross IS NULL, 'first_appearance', if(prev_gross = gross_amount, 'frozen', 'moving'))
        AS history
FROM grouped_lots
LEFT JOIN earlier USING (product_family, snapshot_id, investment_id)
WHERE subclass = 'conflict'
