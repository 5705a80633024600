-- The valued lots of every holding that changed its id.
-- uses: delivered_lots, id_handoffs
SELECT
    product_family, account_id, raw_key,
    dense_rank() OVER (
        PARTITION BY product_family, account_id, raw_key ORDER BY snapshot_created_at, snapshot_id
    ) AS sync_number,
    snapshot_created_at::DATE AS sync_date,
    snapshot_id, investment_id, quantity, gross_amount
FROM delivered_lots
SEMI JOIN id_handoffs USING (product_family, account_id, raw_key)
WHERE d IS NOT NULL AND b IS NOT NULL
