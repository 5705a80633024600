-- The share of records that fail each check.
-- uses: defect_ledger, records
WITH sizes AS (SELECT product_family, record_kind, count(*) AS size FROM records GROUP BY ALL)
SELECT
    product_family, record_kind, check_name, field,
    count(*) AS failures,
    size AS records,
    (((20000 * failures + size) // (2 * size)) * 0.01)::DECIMAL(5, 2) AS failure_pct
FROM defect_ledger
JOIN sizes USING (product_family, record_kind)
GROUP BY product_family, record_kind, check_name, field, size
