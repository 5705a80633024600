-- What the customers who asked for an export hold now, judged by their own rows alone.
-- uses: shown_holdings
SELECT * EXCLUDE (snapshot_id)
FROM shown_holdings
WHERE party_id IN (SELECT party_id FROM party_requests WHERE request_kind = 'export')
QUALIFY (synced_at, snapshot_id)
    = max((synced_at, snapshot_id)) OVER (PARTITION BY party_id, account_id, product_family)
