-- Incomplete and unstable natural keys per family.
-- uses: detail_key_parts, families
WITH details AS (
    SELECT *, count(DISTINCT parts) OVER (PARTITION BY product_family, investment_id) AS versions
    FROM detail_key_parts
)
SELECT
    product_family,
    count(investment_id) AS detail_rows,
    count(*) FILTER (has_null) AS null_key_rows,
    count(*) FILTER (has_blank) AS blank_key_rows,
    count(investment_id) FILTER (trim(ifnull(isin_code, ''), ' ') = '') AS blank_isin_rows,
    count(DISTINCT investment_id) FILTER (versions > 1) AS ids_with_unstable_key
FROM families
LEFT JOIN details USING (product_family)
GROUP BY ALL
