-- Keys without the ISIN that cover several ISINs in one account.
-- uses: stage_position_details
SELECT
    product_family, account_id,
    coalesce(ticker, product_name, debtor_cnpj) AS key_text,
    if(product_family = 'credit_fixed_incomes', due_date, NULL) AS key_due_date,
    count(DISTINCT isin_code) AS isin_count,
    list_sort(list(DISTINCT isin_code)) AS isin_codes
FROM stage_position_details
WHERE product_family NOT IN ('bank_fixed_incomes', 'funds') AND trim(isin_code, ' ') <> ''
GROUP BY ALL
HAVING isin_count > 1
