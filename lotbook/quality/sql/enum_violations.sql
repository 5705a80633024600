-- The values sent outside their lists.
-- uses: defect_values
SELECT product_family, record_kind, field, value AS illegal_value, count(*) AS n
FROM defect_values
WHERE check_name = 'enum'
GROUP BY ALL
