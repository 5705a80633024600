-- Net worth per customer and sync day, by looking back from every day.
-- uses: published_holdings
WITH days AS (
    SELECT DISTINCT party_id, snapshot_created_at::DATE AS day FROM published_holdings
), held AS (
    SELECT *
    FROM days
    JOIN published_holdings USING (party_id)
    WHERE snapshot_created_at::DATE <= day
    QUALIFY (snapshot_created_at, snapshot_id) = max((snapshot_created_at, snapshot_id))
        OVER (PARTITION BY party_id, day, account_id, product_family)
)
SELECT
    party_id, day, currency,
    sum(gross_amount)::TEXT::DOUBLE AS net_worth,
    sum(gross_amount_reported) AS net_worth_reported,
    count(*) AS holding_count,
    count(DISTINCT account_id) AS account_count
FROM held
GROUP BY ALL
