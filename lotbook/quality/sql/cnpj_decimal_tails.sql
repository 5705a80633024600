-- Tax ids that contain a dot.
-- uses: raw_rows
WITH details AS (
    SELECT investment_type, CASE WHEN json_valid(payload_text) THEN payload_text END AS doc
    FROM raw_rows
    WHERE payload_kind = 'detail'
)
SELECT
    investment_type,
    count(*) FILTER (contains(doc ->> '$.data.issuerInstitutionCnpjNumber', '.'))
        AS issuer_tail_count,
    count(*) FILTER (contains(doc ->> '$.data.debtorCnpjNumber', '.')) AS debtor_tail_count,
    count(*) AS record_count
FROM details
GROUP BY ALL
