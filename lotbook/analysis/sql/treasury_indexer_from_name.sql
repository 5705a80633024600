-- The indexer that each treasury lot's name states.
-- uses: canonical_lots
WITH titles AS (
    SELECT
        *,
        translate(product_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS name
    FROM canonical_lots
    WHERE product_family = 'treasure_titles'
)
SELECT
    product_family, snapshot_id, investment_id, product_name,
    titles.indexer AS indexer_delivered,
    CASE
        WHEN contains(name, 'selic') THEN 'SELIC'
        WHEN contains(name, 'ipca') OR contains(name, 'renda+') THEN 'IPCA'
        WHEN contains(name, 'prefixado') THEN 'PRE_FIXADO'
    END AS name_indexer,
    ifnull(name_indexer, indexer_delivered) AS indexer,
    ifnull(name_indexer <> indexer_delivered, false) AS contradicted
FROM titles
