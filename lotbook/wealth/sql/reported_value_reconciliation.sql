-- Published against reported values of the current holdings.
-- uses: current_holdings
WITH held AS (SELECT *, abs(gross_amount - gross_amount_reported) AS gap FROM current_holdings)
SELECT
    institution_id, product_family, currency,
    CASE
        WHEN 'movements:incomplete' IN data_quality_flags THEN 'incomplete'
        WHEN 'quantity_reported:stale' IN data_quality_flags THEN 'stale'
        ELSE 'confirmed'
    END AS verdict,
    count(*) AS holding_count,
    count(gap) AS compared_count,
    count(*) FILTER (gap > 0.02 AND 200 * gap > abs(held.gross_amount_reported)) AS differing_count,
    (sum(held.gross_amount) FILTER (gap IS NOT NULL))::TEXT::DOUBLE AS gross_amount,
    sum(held.gross_amount_reported) FILTER (gap IS NOT NULL) AS gross_amount_reported
FROM held
GROUP BY ALL
