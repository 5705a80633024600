-- The gaps of more than an hour between neighbouring arrivals.
-- uses: raw_rows
SELECT
    feed,
    ingested_at AS quiet_from,
    lead(ingested_at) OVER (PARTITION BY feed ORDER BY ingested_at) AS quiet_until,
    date_diff('second', quiet_from, quiet_until) AS quiet_seconds,
    if(quiet_seconds > 21600, 'error', 'warn') AS status
FROM (SELECT DISTINCT feed, ingested_at FROM raw_rows WHERE ingested_at IS NOT NULL)
QUALIFY quiet_seconds > 3600
