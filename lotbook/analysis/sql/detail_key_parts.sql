-- Every detail record with the unrepaired parts of its natural key.
-- uses: stage_position_details
SELECT
    product_family, snapshot_id, investment_id, ingested_at, isin_code,
    CASE product_family
        WHEN 'bank_fixed_incomes' THEN [isin_code, issuer_cnpj, issue_date::TEXT, due_date::TEXT]
        WHEN 'credit_fixed_incomes' THEN [isin_code, debtor_cnpj, due_date::TEXT]
        ELSE [coalesce(fund_cnpj, product_name, ticker)]
    END AS parts,
    list_count(parts) < len(parts) AS has_null,
    list_contains([trim(part, ' ') FOR part IN parts], '') AS has_blank
FROM stage_position_details
