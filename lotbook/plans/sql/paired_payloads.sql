-- The newest detail `d` and the newest balances `b` of each lot, as structs.
-- uses: stage_position_details, stage_position_balances
WITH details AS (
    SELECT product_family, snapshot_id, investment_id, arg_max(staged, ingested_at) AS d
    FROM stage_position_details AS staged
    GROUP BY ALL
), balances AS (
    SELECT product_family, snapshot_id, investment_id, arg_max(staged, ingested_at) AS b
    FROM stage_position_balances AS staged
    GROUP BY ALL
)
SELECT
    product_family, snapshot_id, investment_id,
    ifnull(d.snapshot_created_at, b.snapshot_created_at) AS snapshot_created_at,
    ifnull(d.institution_id, b.institution_id) AS institution_id,
    ifnull(d.institution_name, b.institution_name) AS institution_name,
    ifnull(d.party_id, b.party_id) AS party_id,
    ifnull(d.account_id, b.account_id) AS account_id,
    ifnull(d.connection_id, b.connection_id) AS connection_id,
    greatest(d.ingested_at, b.ingested_at) AS ingested_at,
    d, b
FROM details
FULL JOIN balances USING (product_family, snapshot_id, investment_id)
