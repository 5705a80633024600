-- Positive quantities valued at nothing, and those that recover.
-- uses: stage_position_balances
WITH balances AS (
    SELECT
        *,
        max(gross_amount) OVER (
            PARTITION BY product_family, investment_id ORDER BY snapshot_created_at
            RANGE BETWEEN INTERVAL 1 SECOND FOLLOWING AND UNBOUNDED FOLLOWING
        ) AS best_later
    FROM stage_position_balances
)
SELECT
    product_family,
    count(*) AS zero_rows,
    count(DISTINCT investment_id) AS lots,
    count(*) FILTER (price > 0) AS with_positive_price,
    min(snapshot_created_at)::DATE AS first_seen,
    max(snapshot_created_at)::DATE AS last_seen,
    count(*) FILTER (best_later > 0) AS recovers_later
FROM balances
WHERE gross_amount = 0 AND quantity > 0
GROUP BY ALL
