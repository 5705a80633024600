-- Cost and unrealized gain of the fixed income held now.
-- uses: judged_lots
WITH held AS (
    SELECT
        *,
        quantity + price + purchase_unit_price IS NOT NULL
            AND 'gross:not_quantity_times_price' NOT IN data_quality_flags AS priced
    FROM judged_lots
    WHERE admission = 'admit' AND product_family NOT IN ('funds', 'variable_incomes')
    QUALIFY (snapshot_created_at, snapshot_id)
        = max((snapshot_created_at, snapshot_id)) OVER (PARTITION BY account_id, product_family)
)
SELECT
    party_id, product_family, currency,
    count(*) AS lot_count,
    count(*) FILTER (priced) AS priced_lots,
    (sum(quantity * purchase_unit_price) FILTER (priced))::TEXT::DOUBLE AS cost,
    (sum(quantity * (price - purchase_unit_price)) FILTER (priced))::TEXT::DOUBLE AS gain
FROM held
GROUP BY ALL
