-- The raw rows of a known family and kind. `short_family` is bank, credit, funds, treasure or
-- variable, and `doc` is the payload if it is valid JSON.
-- uses: raw_rows, families
SELECT
    product_family,
    split_part(product_family, '_', 1) AS short_family,
    if(feed = 'positions', kind, 'transaction') AS record_kind,
    raw_rows.*,
    CASE WHEN json_valid(payload_text) THEN payload_text END AS doc
FROM raw_rows
JOIN families ON investment_type = upper(product_family)
WHERE feed = 'transactions' OR kind IN ('detail', 'balances')
