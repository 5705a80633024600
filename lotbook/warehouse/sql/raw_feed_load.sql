-- What the raw tables hold after a load.
-- uses: raw_rows
SELECT
    feed, investment_type, kind,
    count(*) AS row_count,
    count(DISTINCT investment_id) AS investment_count,
    count(DISTINCT snapshot_id) AS snapshot_count,
    ifnull(sum(length(payload_text)), 0)::BIGINT AS payload_chars
FROM raw_rows
GROUP BY ALL
