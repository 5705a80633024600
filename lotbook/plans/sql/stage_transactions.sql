-- Typed, unrepaired movement payloads.
-- uses: typed_deliveries
SELECT * EXCLUDE (payload_text) FROM typed_deliveries
