-- The rows of each stored table before and after the erasure.
-- uses: canonical_lots, canonical_transactions, published_holdings, fct_movements
WITH erased AS (
    SELECT party_id FROM party_requests WHERE request_kind = 'erase' AND party_id IS NOT NULL
    UNION
    SELECT party_id FROM consents GROUP BY party_id HAVING count(revoked_at) = count(*)
), stored (table_name, party_id) AS (
    SELECT 'raw_positions', party_id FROM raw_positions
    UNION ALL SELECT 'raw_transactions', party_id FROM raw_transactions
    UNION ALL SELECT 'canonical_lots', party_id FROM canonical_lots
    UNION ALL SELECT 'canonical_transactions', party_id FROM canonical_transactions
    UNION ALL SELECT 'fct_holdings', party_id FROM published_holdings
    UNION ALL SELECT 'fct_movements', party_id FROM fct_movements
)
SELECT
    table_name,
    count(stored.party_id) AS rows_before,
    count(erased.party_id) AS rows_erased,
    rows_before - rows_erased AS rows_after,
    count(DISTINCT stored.party_id) FILTER (erased.party_id IS NULL) AS customers_after
FROM unnest([
    'raw_positions', 'raw_transactions', 'canonical_lots', 'canonical_transactions',
    'fct_holdings', 'fct_movements'
]) AS names (table_name)
LEFT JOIN stored USING (table_name)
LEFT JOIN erased ON erased.party_id = stored.party_id
GROUP BY table_name
