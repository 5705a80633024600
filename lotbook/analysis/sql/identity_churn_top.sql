-- The five equities with the most ids, per scope.
-- uses: stage_position_details
WITH split AS (
    SELECT
        scope, if(scope = 'sync', snapshot_id, institution_id) AS scope_id,
        account_id, isin_code, ticker,
        count(DISTINCT investment_id) AS id_count,
        list_sort(list(DISTINCT investment_id)) AS investment_ids
    FROM stage_position_details, unnest(['sync', 'history']) AS scopes (scope)
    WHERE product_family = 'variable_incomes'
    GROUP BY ALL
)
SELECT
    scope,
    row_number() OVER (
        PARTITION BY scope ORDER BY id_count DESC, scope_id, account_id, isin_code, ticker
    ) AS place,
    * EXCLUDE (scope)
FROM split
WHERE id_count > 1
QUALIFY place <= 5
