-- The features, label and split from which the risk of an incomplete ledger is learned.
-- uses: holding_replay, fct_movements
SELECT
    product_family, account_id, holding_key, n_qty_receipts,
    ifnull(DATE '2025-11-01' - min(transaction_date), 0) AS age_days,
    min_running_total < -0.001 AS label,
    if(account_id[1] IN ('0', '1', '2', '3'), 'test', 'train') AS split
FROM holding_replay
JOIN fct_movements USING (product_family, account_id, holding_key)
GROUP BY ALL
