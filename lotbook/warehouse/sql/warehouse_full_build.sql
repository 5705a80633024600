-- The control totals of the five tables of a build.
-- uses: judged_lots, canonical_transactions, published_holdings, fct_movements, dim_holding
WITH stored (table_name, product_family, flags, gross) AS (
    SELECT 'canonical_lots', product_family, data_quality_flags, gross_amount FROM judged_lots
    UNION ALL
    SELECT 'canonical_transactions', product_family, [], gross_amount FROM canonical_transactions
    UNION ALL
    SELECT 'fct_holdings', product_family, data_quality_flags, gross_amount_reported
    FROM published_holdings
    UNION ALL
    SELECT 'fct_movements', product_family, data_quality_flags, gross_amount FROM fct_movements
    UNION ALL
    SELECT 'dim_holding', product_family, [], NULL FROM dim_holding
)
SELECT
    table_name, product_family,
    count(*) AS row_count,
    count(*) FILTER (len(flags) > 0) AS flagged_rows,
    sum(gross) AS gross_total
FROM stored
GROUP BY ALL
