-- Unrepaired lots with their key as delivered.
-- uses: paired_payloads, detail_key_parts
WITH newest_keys AS (
    SELECT DISTINCT ON (product_family, snapshot_id, investment_id)
        product_family, snapshot_id, investment_id,
        if(has_null OR has_blank, NULL, array_to_string(parts, '|')) AS raw_key
    FROM detail_key_parts
    ORDER BY ingested_at DESC
)
SELECT *, b.quantity, b.gross_amount
FROM paired_payloads
LEFT JOIN newest_keys USING (product_family, snapshot_id, investment_id)
