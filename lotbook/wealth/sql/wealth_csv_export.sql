-- The records in each exported file.
-- uses: customer_wealth_lookup, wealth_movements
WITH files AS (
    SELECT DISTINCT party_id, unnest(['holdings.csv', 'movements.csv']) AS file_name
    FROM party_requests
    WHERE request_kind = 'export' AND party_id IS NOT NULL
), lines AS (
    SELECT party_id, 'holdings.csv' AS file_name FROM customer_wealth_lookup
    UNION ALL
    SELECT party_id, 'movements.csv' FROM wealth_movements
)
SELECT
    party_id, file_name,
    count(lines.party_id) AS row_count,
    if(row_count > 0, 'written', 'error_empty') AS status
FROM files
LEFT JOIN lines USING (party_id, file_name)
GROUP BY party_id, file_name
