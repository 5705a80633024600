-- The joint movement history of each conflicting pair.
-- uses: conflict_pair_verdicts, stage_transactions
SELECT
    product_family, fossil_id, live_id, transaction_date, movement_type, transaction_type,
    quantity, gross_amount,
    array_to_string(list_sort(list(DISTINCT investment_id[:8])), ' + ') AS carried_by,
    count(*) AS n_deliveries
FROM conflict_pair_verdicts
JOIN stage_transactions USING (product_family)
WHERE investment_id IN (fossil_id, live_id)
GROUP BY ALL
