-- Every row of both feeds, with unreadable envelope times as nulls.
WITH both_feeds AS (
    SELECT 'positions' AS feed, *, payload_kind AS kind, payload_json AS payload_text
    FROM raw_positions
    UNION ALL BY NAME
    SELECT 'transactions' AS feed, *, payload_source AS kind, transaction_json AS payload_text
    FROM raw_transactions
)
SELECT
    * REPLACE (
        CASE WHEN regexp_full_match(snapshot_created_at, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
            THEN try_strptime(snapshot_created_at, '%Y-%m-%d %H:%M:%S') END AS snapshot_created_at,
        CASE WHEN regexp_full_match(ingested_at, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
            THEN try_strptime(ingested_at, '%Y-%m-%d %H:%M:%S') END AS ingested_at
    ),
    both_feeds.ingested_at AS ingested_at_text
FROM both_feeds
