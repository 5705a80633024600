-- The size and time span of each feed.
-- uses: raw_rows
SELECT
    feed,
    count(raw_rows.feed) AS row_count,
    count(DISTINCT party_id) AS customer_count,
    count(DISTINCT connection_id) AS connection_count,
    count(DISTINCT account_id) AS account_count,
    count(DISTINCT snapshot_id) AS snapshot_count,
    count(DISTINCT [party_id, institution_id]) FILTER (raw_rows.feed IS NOT NULL)
        AS customer_institution_pairs,
    row_count / nullif(snapshot_count, 0) AS rows_per_snapshot,
    min(snapshot_created_at) AS earliest_snapshot,
    max(snapshot_created_at) AS latest_snapshot,
    min(ingested_at) AS earliest_ingest,
    max(ingested_at) AS latest_ingest
FROM (VALUES ('positions'), ('transactions')) AS feeds (feed)
LEFT JOIN raw_rows USING (feed)
GROUP BY feed
