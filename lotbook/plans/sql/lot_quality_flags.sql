-- The flags of every lot.
-- uses: judged_lots
SELECT product_family, snapshot_id, investment_id, admission, data_quality_flags FROM judged_lots
