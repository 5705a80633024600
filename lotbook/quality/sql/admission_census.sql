-- Lots and claimed value per verdict.
-- uses: judged_lots
SELECT
    institution_id, product_family, currency, admission,
    count(*) AS lot_count,
    count(DISTINCT party_id) AS customer_count,
    sum(gross_amount) AS gross_amount
FROM judged_lots
GROUP BY ALL
