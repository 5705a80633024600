-- Investments in a sync by their numbers of balances and detail payloads.
SELECT balances_per_holding, details_per_holding, count(*) AS holding_snapshot_count
FROM (
    SELECT
        (sum(1) FILTER (payload_kind = 'balances'))::BIGINT AS balances_per_holding,
        (sum(1) FILTER (payload_kind = 'detail'))::BIGINT AS details_per_holding
    FROM raw_positions
    WHERE payload_kind IN ('balances', 'detail')
    GROUP BY snapshot_id, investment_id
)
GROUP BY ALL
