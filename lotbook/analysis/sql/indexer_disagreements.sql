-- Lots that name another indexer than most lots of their bond.
-- uses: admitted_bonds, indexer_majority_vote
SELECT
    product_family,
    vote.indexer AS majority_indexer,
    lot.indexer AS dissenting_indexer,
    count(DISTINCT holding_key) AS securities,
    count(*) AS dissenting_lots
FROM admitted_bonds AS lot
JOIN indexer_majority_vote AS vote USING (product_family, holding_key)
WHERE lot.indexer <> vote.indexer
GROUP BY ALL
