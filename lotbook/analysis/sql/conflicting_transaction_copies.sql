-- Movements whose deliveries under one id differ.
-- uses: typed_deliveries
SELECT
    product_family, investment_id, transaction_id,
    count(*) AS times_delivered,
    count(DISTINCT payload_text) AS n_versions,
    count(DISTINCT gross_amount) AS n_amounts,
    min(gross_amount) AS min_amount,
    max(gross_amount) AS max_amount
FROM typed_deliveries
WHERE transaction_id IS NOT NULL
GROUP BY ALL
HAVING n_versions > 1
