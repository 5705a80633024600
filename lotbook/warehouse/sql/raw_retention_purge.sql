-- The raw rows of each feed and type before and after superseded records are purged.
-- uses: raw_rows, records, typed_deliveries
WITH purged AS (
    SELECT feed, investment_type, payload_text
    FROM records
    WHERE feed = 'positions'
    QUALIFY ingested_at < TIMESTAMP '2025-10-15' AND ingested_at < max(ingested_at) OVER (
        PARTITION BY product_family, record_kind, snapshot_id, investment_id
    )
    UNION ALL
    SELECT 'transactions', upper(product_family), payload_text
    FROM typed_deliveries
    WHERE transaction_id IS NOT NULL
    QUALIFY ingested_at < TIMESTAMP '2025-10-15' AND 1 < rank() OVER (
        PARTITION BY product_family, transaction_id
        ORDER BY (ingested_at, snapshot_id, payload_source, investment_id, payload_text) DESC
    )
), signed AS (
    SELECT feed, investment_type, payload_text, 1 AS sign FROM raw_rows
    UNION ALL
    SELECT *, -1 FROM purged
)
SELECT
    feed, investment_type,
    count(*) FILTER (sign = 1) AS rows_before,
    count(*) FILTER (sign = -1) AS rows_purged,
    sum(sign)::BIGINT AS rows_after,
    sum(sign * length(ifnull(payload_text, '')))::BIGINT AS payload_chars_after
FROM signed
GROUP BY ALL
