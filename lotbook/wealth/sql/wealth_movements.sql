-- The movements behind the current holdings.
-- uses: fct_movements, current_holdings, dim_holding
SELECT
    party_id, transaction_date, institution_name, institution_id, account_id, product_family,
    holding_name, holding_key, movement_type, transaction_type, transaction_type_additional_info,
    round(quantity, 6)::DOUBLE AS quantity,
    round(gross_amount, 2)::DOUBLE AS gross_amount,
    round(net_amount, 2)::DOUBLE AS net_amount,
    currency, transaction_id, data_quality_flags
FROM fct_movements
LEFT JOIN dim_holding USING (product_family, holding_key)
SEMI JOIN current_holdings USING (product_family, account_id, holding_key)
