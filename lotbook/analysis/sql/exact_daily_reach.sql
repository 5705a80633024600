-- The distinct counts that the daily reach estimates.
-- uses: records
SELECT
    institution_id, snapshot_created_at::DATE AS sync_day,
    count(*) AS record_count,
    count(DISTINCT party_id) AS customers,
    count(DISTINCT account_id) AS accounts,
    count(DISTINCT investment_id) AS investments
FROM records
WHERE feed = 'positions'
GROUP BY CUBE (institution_id, sync_day)
HAVING count(*) > 0
