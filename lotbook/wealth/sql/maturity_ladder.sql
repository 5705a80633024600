-- Current fixed income by indexer and year of maturity.
-- uses: current_holdings, dim_holding
SELECT
    product_family, indexer, year(due_date) AS due_year, currency,
    count(*) AS holding_count,
    count(DISTINCT party_id) AS customer_count,
    count(*) FILTER ('holding:matured' IN data_quality_flags) AS matured_count,
    sum(gross_amount)::TEXT::DOUBLE AS gross_amount
FROM current_holdings
LEFT JOIN dim_holding USING (product_family, holding_key)
WHERE product_family NOT IN ('funds', 'variable_incomes')
GROUP BY ALL
