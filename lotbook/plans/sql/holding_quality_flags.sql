-- The flags of every holding in every sync.
-- uses: published_holdings
SELECT
    product_family, snapshot_id, account_id, holding_key, snapshot_created_at, data_quality_flags
FROM published_holdings
