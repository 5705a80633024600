-- The latest known value of each attribute of each security. arg_max skips null values.
-- uses: judged_lots
WITH described AS (
    SELECT
        product_family, holding_key, snapshot_created_at,
        coalesce(debtor_name, product_type, fund_name, product_name, ticker) AS holding_name,
        isin_code, issuer_cnpj, debtor_cnpj, debtor_name, fund_cnpj, ticker,
        product_type AS investment_type,
        indexer, pre_fixed_rate, post_fixed_indexer_percentage, issue_date, due_date, purchase_date
    FROM judged_lots
    WHERE admission = 'admit'
)
SELECT
    product_family, holding_key,
    arg_max(
        COLUMNS(* EXCLUDE (product_family, holding_key, snapshot_created_at)),
        (snapshot_created_at, COLUMNS(* EXCLUDE (product_family, holding_key, snapshot_created_at)))
    )
FROM described
GROUP BY product_family, holding_key
