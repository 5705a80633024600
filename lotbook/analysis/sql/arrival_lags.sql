-- The seconds from sync to arrival of every raw row with both times readable.
-- uses: raw_rows
SELECT
    feed, institution_id, institution_name,
    date_trunc('week', ingested_at)::DATE AS week_start,
    date_diff('second', snapshot_created_at, ingested_at) AS seconds
FROM raw_rows
WHERE seconds IS NOT NULL
