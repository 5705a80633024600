-- Each id's latest balances record, and whether its quantity or price ever changed.
-- uses: stage_position_balances
SELECT DISTINCT ON (product_family, investment_id)
    product_family, investment_id,
    snapshot_created_at AS synced_at,
    quantity AS balance_quantity,
    price AS balance_price,
    count(DISTINCT quantity) OVER same_id > 1 AS quantity_changed,
    count(DISTINCT price) OVER same_id > 1 AS price_changed
FROM stage_position_balances
WINDOW same_id AS (PARTITION BY product_family, investment_id)
ORDER BY (snapshot_created_at, snapshot_id, ingested_at) DESC
