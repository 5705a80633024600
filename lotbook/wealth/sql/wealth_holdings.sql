-- What every customer holds now.
-- uses: shown_holdings, current_holdings
SELECT * EXCLUDE (snapshot_id)
FROM shown_holdings
SEMI JOIN current_holdings USING (product_family, snapshot_id, account_id, holding_key)
