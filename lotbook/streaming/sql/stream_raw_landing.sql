-- What lands per feed and day.
-- uses: raw_rows
SELECT
    feed, ingested_at::DATE AS arrival_day,
    count(*) AS row_count,
    count(DISTINCT ingested_at_text) AS batch_count,
    count(DISTINCT snapshot_id) AS snapshot_count
FROM raw_rows
GROUP BY ALL
