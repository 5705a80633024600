-- Every published holding as the page would show it, plus its sync.
-- uses: published_holdings, dim_holding
SELECT
    party_id, institution_name, institution_id, account_id, product_family, holding_name,
    holding_key,
    round(unit_price, 4)::DOUBLE AS unit_price,
    round(quantity, 6)::DOUBLE AS quantity,
    round(gross_amount, 2)::DOUBLE AS gross_amount,
    round(quantity_reported, 6)::DOUBLE AS quantity_reported,
    round(gross_amount_reported, 2)::DOUBLE AS gross_amount_reported,
    currency, reference_date, snapshot_created_at AS synced_at, data_quality_flags, snapshot_id
FROM published_holdings
LEFT JOIN dim_holding USING (product_family, holding_key)
