-- The streamed lots end up as the batch build's.
-- uses: judged_lots
SELECT
    product_family, snapshot_id, investment_id, account_id, ingested_at, natural_key, quantity,
    gross_amount, admission, data_quality_flags
FROM judged_lots
