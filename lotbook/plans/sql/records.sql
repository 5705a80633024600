-- The rows that the model takes in.
-- uses: known_rows
SELECT * FROM known_rows WHERE snapshot_created_at IS NOT NULL AND ingested_at IS NOT NULL
