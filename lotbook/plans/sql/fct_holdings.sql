-- The published holdings with their computed measures as the nearest floats.
-- uses: published_holdings
SELECT
    * REPLACE (
        unit_price::TEXT::DOUBLE AS unit_price,
        quantity::TEXT::DOUBLE AS quantity,
        gross_amount::TEXT::DOUBLE AS gross_amount
    )
FROM published_holdings
