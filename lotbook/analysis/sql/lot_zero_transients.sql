-- Single ids worth nothing for exactly one sync.
-- uses: paired_payloads
WITH triples AS (
    SELECT *, list(quantity) OVER around AS held, list(gross_amount) OVER around AS worth
    FROM (SELECT b.* FROM paired_payloads WHERE b IS NOT NULL)
    WINDOW around AS (
        PARTITION BY product_family, party_id, investment_id
        ORDER BY snapshot_created_at, snapshot_id
        ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING
    )
)
SELECT
    product_family, snapshot_id, investment_id, party_id, snapshot_created_at, quantity,
    worth[1] AS prev_gross, worth[3] AS next_gross
FROM triples
WHERE worth[1] > 0 AND worth[2] = 0 AND worth[3] > 0 AND held[1] = held[2] AND held[2] = held[3]
