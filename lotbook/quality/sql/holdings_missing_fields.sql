-- The published holdings that lack an expected field.
-- uses: published_holdings
SELECT
    product_family, snapshot_id, account_id, holding_key, party_id, gross_amount_reported,
    list_sort([flag[:-9] FOR flag IN data_quality_flags IF suffix(flag, ':missing')])
        AS missing_fields,
    [flag FOR flag IN data_quality_flags IF NOT suffix(flag, ':missing')] AS other_flags
FROM published_holdings
WHERE len(missing_fields) > 0
