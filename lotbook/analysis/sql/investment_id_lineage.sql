-- The transitive closure of sharing a natural key within an account.
-- uses: canonical_lots
WITH RECURSIVE keys AS (
    SELECT DISTINCT product_family, account_id, investment_id, natural_key FROM canonical_lots
), reach AS (
    SELECT DISTINCT product_family, account_id, investment_id AS origin, investment_id FROM keys
    UNION
    SELECT product_family, account_id, origin, other.investment_id
    FROM reach
    JOIN keys AS own USING (product_family, account_id, investment_id)
    JOIN keys AS other USING (product_family, account_id, natural_key)
)
SELECT
    product_family, account_id, origin AS investment_id,
    min(reach.investment_id) AS lineage_id,
    count(DISTINCT reach.investment_id) AS lineage_size,
    count(DISTINCT natural_key) AS key_count
FROM reach
JOIN keys USING (product_family, account_id, investment_id)
GROUP BY product_family, account_id, origin
