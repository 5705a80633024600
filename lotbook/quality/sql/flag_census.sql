-- How often each flag reaches consumers.
-- uses: published_holdings, fct_movements
WITH facts AS (
    SELECT 'fct_holdings' AS table_name, institution_id, product_family, data_quality_flags
    FROM published_holdings
    UNION ALL
    SELECT 'fct_movements', institution_id, product_family, data_quality_flags FROM fct_movements
), carried AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY table_name, institution_id, product_family) AS total_rows,
        unnest(if(len(data_quality_flags) = 0, ['row:clean'], data_quality_flags)) AS flag
    FROM facts
)
SELECT
    table_name, institution_id, product_family, flag,
    split_part(flag, ':', 1) AS subject,
    split_part(flag, ':', 2) AS verdict,
    count(*) AS flagged_rows,
    total_rows
FROM carried
GROUP BY ALL
