-- The three commonest wrong forms of each identifier and date field.
-- uses: defect_values
SELECT
    product_family, field,
    row_number() OVER (PARTITION BY product_family, field ORDER BY count(*) DESC, value) AS place,
    value AS bad_value,
    count(*) AS n
FROM defect_values
WHERE record_kind = 'detail' AND check_name IN ('cnpj_form', 'isin_form', 'placeholder_date')
GROUP BY product_family, field, value
QUALIFY place <= 3
