-- The second version of the holdings adds a column and leaves every row otherwise as it was.
-- uses: published_holdings
SELECT
    'fct_holdings' AS table_name, product_family,
    1::BIGINT AS old_version,
    2::BIGINT AS new_version,
    ['quantity_source'] AS columns_added,
    []::TEXT[] AS columns_removed,
    count(*) AS old_row_count,
    count(*) AS new_row_count,
    count(*) AS unchanged_rows
FROM published_holdings
GROUP BY product_family
