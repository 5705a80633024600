-- Position defects per institution, sync day and check.
-- uses: defect_values
SELECT
    institution_id, snapshot_created_at::DATE AS sync_day, check_name,
    count(*) AS failures,
    max(ingested_at) AS last_ingested_at
FROM defect_values
WHERE record_kind <> 'transaction'
GROUP BY ALL
