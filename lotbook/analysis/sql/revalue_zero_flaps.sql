-- Transient zeros valued at the last price that was not zero.
-- uses: published_holdings
WITH priced AS (
    SELECT
        *,
        last_value(nullif(unit_price, 0) IGNORE NULLS) OVER so_far AS quote,
        last_value(if(unit_price <> 0, snapshot_id, NULL) IGNORE NULLS) OVER so_far AS quoted_in
    FROM published_holdings
    WINDOW so_far AS (
        PARTITION BY product_family, account_id, holding_key
        ORDER BY snapshot_created_at, snapshot_id
    )
)
SELECT
    product_family, snapshot_id, account_id, holding_key,
    priced.quantity::TEXT::DOUBLE AS quantity,
    gross_amount_reported,
    quote::TEXT::DOUBLE AS last_price,
    quoted_in AS price_snapshot_id,
    round(priced.quantity * quote, 10)::TEXT::DOUBLE AS revalued_gross
FROM priced
WHERE 'gross:zero_transient' IN data_quality_flags
