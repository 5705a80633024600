-- The institutions behind each defect.
-- uses: defect_ledger
SELECT
    product_family, record_kind, check_name, field, institution_name,
    count(*) AS n,
    count(DISTINCT investment_id) AS investment_count,
    count(*) OVER (PARTITION BY product_family, record_kind, check_name, field)
        AS institutions_involved
FROM defect_ledger
GROUP BY product_family, record_kind, check_name, field, institution_name
