-- Every canonical transaction with its holding and event, found by comparing all pairs.
-- uses: canonical_transactions, judged_lots
WITH placed AS (
    SELECT
        *,
        (
            SELECT coalesce(max(lot.natural_key), txn.investment_id)
            FROM judged_lots AS lot
            WHERE lot.product_family = txn.product_family AND lot.investment_id = txn.investment_id
        ) AS holding_key
    FROM canonical_transactions AS txn
), numbered AS (
    SELECT
        *,
        dense_rank() OVER (
            ORDER BY product_family, account_id, holding_key, transaction_date, movement_type,
                transaction_type, transaction_type_additional_info, quantity, gross_amount, currency
        ) AS event
    FROM placed
), sightings AS (
    SELECT DISTINCT event, lot.snapshot_id, lot.account_id, lot.natural_key, lot.gross_amount
    FROM numbered
    JOIN judged_lots AS lot USING (product_family, investment_id)
    WHERE lot.admission = 'admit'
), genuine AS (
    SELECT event
    FROM sightings AS one
    JOIN sightings AS other USING (event, snapshot_id, account_id, natural_key)
    WHERE one.gross_amount IS DISTINCT FROM other.gross_amount
)
SELECT
    *,
    count(DISTINCT investment_id) OVER (PARTITION BY event) > 1
        AND event NOT IN (SELECT event FROM genuine) AS reissued,
    first_value(investment_id) OVER (PARTITION BY event ORDER BY ingested_at, investment_id)
        AS kept_investment_id
FROM numbered
