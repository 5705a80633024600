-- The delivered lots that are in a duplicate group.
-- uses: delivered_lots, duplicate_groups
SELECT delivered_lots.*, subclass, n_ids
FROM delivered_lots
JOIN duplicate_groups USING (product_family, snapshot_id, account_id, raw_key)
