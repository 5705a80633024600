-- The holdings of each account's latest sync per family.
-- uses: published_holdings
SELECT *
FROM published_holdings
QUALIFY (snapshot_created_at, snapshot_id)
    = max((snapshot_created_at, snapshot_id)) OVER (PARTITION BY account_id, product_family)
