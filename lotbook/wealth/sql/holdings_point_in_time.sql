-- Each published holding with the movements dated up to its own day.
-- uses: published_holdings, fct_movements
WITH booked AS (
    SELECT
        product_family, account_id, holding_key,
        ifnull(quantity, 0) * if(movement_type = 'ENTRADA', 1, -1) AS effect,
        ifnull(transaction_date, if(movement_type = 'SAIDA', '9999-12-31', '1970-01-01')::DATE)
            AS booked_on
    FROM fct_movements
), dated AS (
    SELECT
        *,
        ifnull(reference_date, snapshot_created_at::DATE) AS as_of_date,
        if('movements:incomplete' IN data_quality_flags, 'provider', 'replay') AS basis
    FROM published_holdings
), replayed AS (
    SELECT
        product_family, snapshot_id, account_id, holding_key, party_id, currency, as_of_date, basis,
        quantity, unit_price,
        ifnull(sum(effect) FILTER (booked_on <= as_of_date), 0) AS so_far,
        count(*) FILTER (booked_on > as_of_date) AS later_movements
    FROM dated
    LEFT JOIN booked USING (product_family, account_id, holding_key)
    GROUP BY ALL
)
SELECT
    product_family, snapshot_id, account_id, holding_key, party_id, currency, as_of_date, basis,
    if(basis = 'replay', so_far, quantity)::DOUBLE AS quantity_as_of,
    round(if(basis = 'replay', so_far, quantity) * unit_price, 10)::DOUBLE AS gross_as_of,
    later_movements
FROM replayed
