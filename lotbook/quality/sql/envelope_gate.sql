-- The checks on delivery metadata and grain.
-- uses: known_rows, families
WITH checked AS (
    SELECT *, if(record_kind = 'transaction', doc ->> 'transactionId', NULL) AS transaction_id
    FROM known_rows
), expected AS (
    SELECT product_family, record_kind, check_name
    FROM
        families,
        unnest(['detail', 'balances', 'transaction']) AS kinds (record_kind),
        unnest([
            'grain', 'not_null:snapshot_id', 'not_null:investment_id',
            'not_null:snapshot_created_at', 'not_null:institution_id', 'not_null:institution_name',
            'not_null:party_id', 'not_null:account_id', 'not_null:connection_id',
            'not_null:ingested_at', 'not_null:transaction_id'
        ]) AS checks (check_name)
    WHERE record_kind = 'transaction' OR check_name <> 'not_null:transaction_id'
), empties AS (
    SELECT
        product_family, record_kind,
        count(*) - count(COLUMNS('.*_(id|at|name)$')) AS "not_null:\0"
    FROM (
        SELECT
            product_family, record_kind, snapshot_id, investment_id, snapshot_created_at,
            institution_id, institution_name, party_id, account_id, connection_id, ingested_at,
            transaction_id
        FROM checked
    )
    GROUP BY ALL
), repeats AS (
    SELECT product_family, record_kind
    FROM checked
    GROUP BY
        product_family, record_kind, snapshot_id, investment_id, payload_source, transaction_id,
        if(record_kind = 'transaction', NULL, ingested_at)
    HAVING count(*) > 1
), found AS (
    SELECT *
    FROM (UNPIVOT empties ON COLUMNS('^not_null') INTO NAME check_name VALUE n)
    UNION ALL
    SELECT product_family, record_kind, 'grain', count(*) FROM repeats GROUP BY ALL
), sizes AS (
    SELECT product_family, record_kind, count(*) AS size FROM checked GROUP BY ALL
)
SELECT
    product_family, record_kind, check_name,
    ifnull(n, 0) AS failures,
    ifnull(size, 0) AS rows_checked,
    if(n > 0, 'error', 'pass') AS status
FROM expected
LEFT JOIN found USING (product_family, record_kind, check_name)
LEFT JOIN sizes USING (product_family, record_kind)
