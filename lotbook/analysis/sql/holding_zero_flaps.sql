-- Delivered holdings worth nothing for exactly one sync.
-- uses: delivered_lots
WITH entries AS (
    SELECT
        product_family, snapshot_id, account_id, raw_key,
        max(snapshot_created_at) AS synced_at,
        sum(quantity) AS quantity,
        sum(gross_amount) AS gross_amount
    FROM delivered_lots
    WHERE raw_key IS NOT NULL AND b IS NOT NULL
    GROUP BY ALL
), triples AS (
    SELECT *, list(quantity) OVER around AS held, list(gross_amount) OVER around AS worth
    FROM entries
    WINDOW around AS (
        PARTITION BY product_family, account_id, raw_key ORDER BY synced_at, snapshot_id
        ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING
    )
)
SELECT
    product_family, snapshot_id, account_id, raw_key, synced_at, quantity,
    worth[1] AS prev_gross, gross_amount, worth[3] AS next_gross
FROM triples
WHERE worth[1] > 0 AND worth[2] = 0 AND worth[3] > 0 AND held[1] = held[2] AND held[2] = held[3]
