-- The verdict on every lot.
-- uses: judged_lots
SELECT
    product_family, snapshot_id, investment_id, account_id, natural_key, holding_key, quantity,
    gross_amount, admission, zero_copy_dropped
FROM judged_lots
