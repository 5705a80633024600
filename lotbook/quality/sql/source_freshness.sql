-- The age of each feed's newest arrival on 1 November 2025.
-- uses: raw_rows
SELECT
    feed,
    max(ingested_at) AS newest_ingested_at,
    date_diff('second', newest_ingested_at, TIMESTAMP '2025-11-01') AS age_seconds,
    CASE WHEN age_seconds <= 3600 THEN 'pass' WHEN age_seconds <= 21600 THEN 'warn' ELSE 'error' END
        AS status
FROM (VALUES ('positions'), ('transactions')) AS feeds (feed)
LEFT JOIN raw_rows USING (feed)
GROUP BY feed
