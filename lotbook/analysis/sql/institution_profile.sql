-- Volume, customers and syncs per institution.
-- uses: raw_rows
SELECT
    institution_id, institution_name,
    count(*) AS record_count,
    count(DISTINCT party_id) AS customer_count,
    count(DISTINCT snapshot_id) AS snapshot_count,
    min(snapshot_created_at) AS first_snapshot,
    max(snapshot_created_at) AS last_snapshot
FROM raw_rows
WHERE feed = 'positions'
GROUP BY ALL
