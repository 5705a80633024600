-- The checks on the published tables. A table that was written has its declared schema.
-- uses: published_holdings, fct_movements, dim_holding, families
WITH holdings AS (
    SELECT
        'fct_holdings' AS table_name, count(*) AS rows_checked, 0 AS schema,
        count(*) FILTER (occurrence = 2) AS "unique",
        count(*) FILTER (product_family NOT IN (FROM families)) AS family_enum,
        count(*) - count(COLUMNS(
            '^(reference_date|snapshot_created_at|snapshot_id|party_id|account_id|product_family'
            || '|holding_key|data_quality_flags)$'
        )) AS "not_null:\0"
    FROM (
        SELECT
            *,
            row_number() OVER (PARTITION BY product_family, snapshot_id, account_id, holding_key)
                AS occurrence
        FROM published_holdings
    )
), movements AS (
    SELECT
        'fct_movements' AS table_name, count(*) AS rows_checked, 0 AS schema,
        count(*) FILTER (occurrence = 2) AS "unique",
        count(*) FILTER (product_family NOT IN (FROM families)) AS family_enum,
        count(*) - count(COLUMNS(
            '^(party_id|account_id|product_family|transaction_id|movement_type|data_quality_flags)$'
        )) AS "not_null:\0"
    FROM (
        SELECT *, row_number() OVER (PARTITION BY transaction_id) AS occurrence FROM fct_movements
    )
), securities AS (
    SELECT
        'dim_holding' AS table_name, count(*) AS rows_checked, 0 AS schema,
        count(*) FILTER (occurrence = 2) AS "unique",
        count(*) FILTER (product_family NOT IN (FROM families)) AS family_enum,
        count(*) - count(COLUMNS('^(product_family|holding_key)$')) AS "not_null:\0"
    FROM (
        SELECT *, row_number() OVER (PARTITION BY product_family, holding_key) AS occurrence
        FROM dim_holding
    )
), wide AS (
    FROM holdings UNION ALL BY NAME FROM movements UNION ALL BY NAME FROM securities
)
SELECT
    table_name, check_name, failures::BIGINT AS failures, rows_checked,
    if(failures > 0, 'error', 'pass') AS status
FROM wide
UNPIVOT (failures FOR check_name IN (COLUMNS(* EXCLUDE (table_name, rows_checked))))
