-- Holdings whose next sighting comes two syncs later.
-- uses: judged_lots
WITH syncs AS (
    SELECT
        account_id, snapshot_id,
        max(snapshot_created_at) AS synced_at,
        row_number() OVER (PARTITION BY account_id ORDER BY synced_at, snapshot_id) AS step
    FROM judged_lots
    GROUP BY account_id, snapshot_id
), gaps AS (
    SELECT
        product_family, account_id, holding_key,
        syncs.step + 1 AS step,
        snapshot_id AS prev_snapshot_id,
        lead(snapshot_id) OVER sightings AS next_snapshot_id
    FROM (SELECT DISTINCT product_family, account_id, holding_key, snapshot_id FROM judged_lots)
    JOIN syncs USING (account_id, snapshot_id)
    WINDOW sightings AS (PARTITION BY product_family, account_id, holding_key ORDER BY syncs.step)
    QUALIFY lead(syncs.step) OVER sightings = syncs.step + 2
)
SELECT
    product_family, account_id, holding_key, snapshot_id, synced_at, prev_snapshot_id,
    next_snapshot_id
FROM gaps
JOIN syncs USING (account_id, step)
