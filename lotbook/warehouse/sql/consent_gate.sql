-- The rows taken in or refused under each connection's consent.
-- uses: raw_rows
SELECT
    feed, raw_rows.institution_id,
    CASE
        WHEN consents.connection_id IS NULL THEN 'no_consent'
        WHEN epoch_us(snapshot_created_at) >= epoch_us(revoked_at) THEN 'revoked'
        WHEN snapshot_created_at IS NULL
            OR epoch_us(snapshot_created_at) < epoch_us(granted_at)
            OR epoch_us(snapshot_created_at) >= epoch_us(expires_at) THEN 'outside_term'
        WHEN NOT ifnull(list_contains(scopes, investment_type), false) THEN 'out_of_scope'
        ELSE 'accepted'
    END AS verdict,
    count(*) AS row_count,
    count(DISTINCT raw_rows.connection_id) AS connection_count
FROM raw_rows
LEFT JOIN consents ON consents.connection_id = raw_rows.connection_id
GROUP BY ALL
