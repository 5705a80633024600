-- The latest delivery of each movement under each id, with its effect on the quantity.
-- uses: typed_deliveries
SELECT DISTINCT ON (product_family, investment_id, transaction_id)
    *,
    count(*) OVER (PARTITION BY product_family, investment_id, transaction_id) AS times_delivered,
    ifnull(quantity, 0) * if(movement_type = 'ENTRADA', 1, -1) AS effect,
    transaction_date::TEXT IN ('0001-01-01', '1970-01-01') AS lost
FROM typed_deliveries
WHERE transaction_id IS NOT NULL
ORDER BY (ingested_at, snapshot_id, payload_source, payload_text) DESC
