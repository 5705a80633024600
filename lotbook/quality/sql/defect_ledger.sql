-- One row per record, failed warning check and field.
-- uses: defect_values
SELECT * EXCLUDE (snapshot_created_at, value) FROM defect_values
