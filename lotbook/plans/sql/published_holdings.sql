-- The holdings as they are stored, with decimal measures.
-- uses: summed_lots, holding_replay
WITH numbered AS (
    SELECT
        *,
        dense_rank() OVER (ORDER BY product_family, account_id, holding_key) AS series,
        row_number() OVER (
            PARTITION BY product_family, account_id, holding_key
            ORDER BY snapshot_created_at, snapshot_id
        ) AS step
    FROM summed_lots
    LEFT JOIN holding_replay USING (product_family, account_id, holding_key)
), flagged AS (
    SELECT
        here.*,
        here.inherited
        || if(here.n_investment_ids > 1, ['investment_id:multiple'], [])
        || if(here.n_investment_ids > 1 AND here.has_zero_lot, ['lot:zero_kept'], [])
        || if(
            here.gross_amount_reported = 0
                AND earlier.gross_amount_reported > 0 AND later.gross_amount_reported > 0
                AND earlier.quantity_reported = here.quantity_reported
                AND later.quantity_reported = here.quantity_reported,
            ['gross:zero_transient'],
            []
        )
        || if(
            NOT list_has_all(here.investment_ids, earlier.investment_ids)
                AND NOT list_has_all(earlier.investment_ids, here.investment_ids),
            ['investment_id:replaced'],
            []
        )
        || CASE
            WHEN coalesce(here.incomplete, true) THEN ['movements:incomplete']
            WHEN abs(here.quantity_reported - here.replay_quantity) >= 0.001
                THEN ['quantity_reported:stale']
            ELSE []
        END
        || if(
            here.due_date < here.reference_date AND here.gross_amount_reported > 0,
            ['holding:matured'],
            []
        ) AS raised
    FROM numbered AS here
    LEFT JOIN numbered AS earlier ON earlier.series = here.series AND earlier.step = here.step - 1
    LEFT JOIN numbered AS later ON later.series = here.series AND later.step = here.step + 1
), scaled AS (
    SELECT
        *,
        replace(gross_amount_reported::DECIMAL(38, 20)::TEXT, '.', '')::HUGEINT AS worth,
        replace(unit_price::TEXT, '.', '')::HUGEINT AS each_worth
    FROM flagged
)
SELECT
    reference_date, snapshot_created_at, snapshot_id, party_id, account_id, institution_id,
    institution_name, product_family, holding_key, unit_price,
    CASE
        WHEN 'movements:incomplete' NOT IN raised THEN replay_quantity
        WHEN 'gross:not_quantity_times_price' IN raised AND worth IS NOT NULL AND each_worth > 0
            THEN (sign(worth) * ((2 * abs(worth) + each_worth) // (2 * each_worth)))::DECIMAL(28, 0)
                * 0.0000000001
        ELSE quantity_reported
    END AS quantity,
    round(quantity * unit_price, 10) AS gross_amount,
    replay_quantity AS quantity_derived,
    quantity_reported, gross_amount_reported, net_amount_reported, currency, n_investment_ids,
    investment_ids,
    list_sort(list_distinct(raised)) AS data_quality_flags
FROM scaled
