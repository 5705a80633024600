-- Replay verdicts by number of receipts.
-- uses: lot_replay_verdicts
SELECT
    product_family, verdict, if(n_qty_receipts > 1, 'two_or_more', 'one') AS receipt_class,
    count(*) AS lots,
    count(*) FILTER (abs(balance_quantity - first_quantity) < 0.000000001) AS equals_first_receipt,
    count(*) FILTER (replay_quantity < -0.001) AS ending_negative,
    count(*) FILTER (min_face_value < -0.001) AS dips_at_face_value,
    count(*) FILTER (min_best_case < -0.001) AS dips_under_best_case
FROM lot_replay_verdicts
GROUP BY ALL
