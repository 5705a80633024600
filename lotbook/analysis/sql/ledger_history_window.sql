-- The age of the movements on a holding's first, second and later days.
-- uses: fct_movements
WITH dated AS (
    SELECT
        *,
        dense_rank() OVER (
            PARTITION BY product_family, account_id, holding_key ORDER BY transaction_date
        ) AS nth_day,
        transaction_date >= ingested_at::DATE - INTERVAL 12 MONTH AS recent
    FROM fct_movements
    WHERE transaction_date IS NOT NULL
)
SELECT
    product_family, ['first', 'second', 'later'][least(nth_day, 3)] AS ledger_day,
    count(*) AS movements,
    count(*) FILTER (recent) AS within_last_year,
    count(*) FILTER (recent) / count(*) AS recent_share,
    min(transaction_date) AS earliest_date
FROM dated
GROUP BY ALL
