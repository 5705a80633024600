-- The payload fields in which the lots of a duplicate group disagree.
-- uses: grouped_lots
WITH cells AS (
    SELECT
        product_family, snapshot_id, account_id, raw_key, subclass, investment_id,
        unnest(
            [('detail.', e.key, e.value) FOR e IN map_entries(d::MAP(TEXT, TEXT))]
            || ifnull([('balances.', e.key, e.value) FOR e IN map_entries(b::MAP(TEXT, TEXT))], [])
        ) AS cell
    FROM grouped_lots
), stated AS (
    SELECT * EXCLUDE (cell), cell[1] || cell[2] AS field, cell[3] AS value
    FROM cells
    WHERE cell[2] NOT IN (
        'product_family', 'snapshot_id', 'investment_id', 'snapshot_created_at', 'institution_id',
        'institution_name', 'party_id', 'account_id', 'connection_id', 'ingested_at'
    )
)
SELECT product_family, snapshot_id, account_id, raw_key, subclass, investment_id, field, value
FROM (SELECT DISTINCT * EXCLUDE (field, value) FROM stated)
JOIN (SELECT DISTINCT product_family, field FROM stated) USING (product_family)
LEFT JOIN stated
    USING (product_family, snapshot_id, account_id, raw_key, subclass, investment_id, field)
QUALIFY count(DISTINCT [value])
    OVER (PARTITION BY product_family, snapshot_id, account_id, raw_key, field) > 1
