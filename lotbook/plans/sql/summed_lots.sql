-- Admitted lots summed per holding and sync, with a ten-place unit price.
-- Dividing decimals gives a float, so the weighted price is rounded in whole numbers.
-- uses: judged_lots
WITH sums AS (
    SELECT
        product_family, snapshot_id, account_id, holding_key,
        max(party_id) AS party_id,
        max(institution_id) AS institution_id,
        max(institution_name) AS institution_name,
        max(snapshot_created_at) AS snapshot_created_at,
        max(reference_date) AS reference_date,
        max(currency) AS currency,
        max(due_date) AS due_date,
        sum(quantity) AS quantity_reported,
        sum(gross_amount) AS gross_amount_reported,
        sum(net_amount) AS net_amount_reported,
        avg(lot_price)::DECIMAL(38, 10) AS unit_price,
        count(*) AS n_investment_ids,
        list(investment_id ORDER BY investment_id) AS investment_ids,
        count(nullif(gross_amount, 0)) < count(*) AS has_zero_lot,
        flatten(list(data_quality_flags)) AS inherited,
        replace(sum(quantity * lot_price)::DECIMAL(38, 20)::TEXT, '.', '')::HUGEINT AS worth,
        replace(sum(quantity)::TEXT, '.', '')::HUGEINT AS weight
    FROM judged_lots
    WHERE admission = 'admit'
    GROUP BY ALL
)
SELECT
    * EXCLUDE (worth, weight) REPLACE (
        coalesce(
            (
                sign(worth) * sign(weight)
                    * ((2 * abs(worth) + abs(weight)) // nullif(2 * abs(weight), 0))
            )::DECIMAL(28, 0) * 0.0000000001,
            unit_price
        ) AS unit_price
    )
FROM sums
