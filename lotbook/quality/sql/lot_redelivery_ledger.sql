-- The payloads that came more than once within a sync.
-- uses: records
SELECT
    product_family, record_kind, snapshot_id, investment_id,
    count(*) AS n_records,
    count(DISTINCT ingested_at) AS n_arrivals,
    count(DISTINCT payload_text) AS n_payloads,
    min(ingested_at) AS first_ingested_at,
    max(ingested_at) AS last_ingested_at
FROM records
WHERE feed = 'positions'
GROUP BY ALL
HAVING count(*) > 1
