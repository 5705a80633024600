-- Every page as it comes back from an archive that stores each payload once.
WITH payloads AS (
    SELECT page_id, ifnull(html, '') AS payload, unhex(sha1(payload))::BIT::TEXT AS bits FROM pages
)
SELECT
    page_id,
    strlen(payload) AS payload_bytes,
    array_to_string(
        [
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || substr(bits, place, 5))::INT + 1]
            FOR place IN range(1, 160, 5)
        ],
        ''
    ) AS payload_digest,
    if(page_id = min(page_id) OVER same, 'response', 'revisit') AS record_type,
    nullif(min(page_id) OVER same, page_id) AS refers_to
FROM payloads
WINDOW same AS (PARTITION BY payload)
