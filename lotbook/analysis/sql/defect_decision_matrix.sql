-- The defects that show only across records, and the decision on each.
-- uses: duplicate_groups, id_handoffs, holding_zero_flaps, delivered_lots
WITH kinds AS (
    SELECT
        n_zero_gross,
        CASE
            WHEN subclass <> 'conflict' THEN subclass
            WHEN (n_ids, n_zero_gross, n_positive_gross) = (2, 1, 1) AND min_quantity > 0
                THEN 'zero'
            ELSE 'other'
        END AS kind
    FROM duplicate_groups
)
SELECT 'hard_duplicate' AS defect, count(*) AS occurrences, 'reject_copies' AS decision
FROM kinds
WHERE kind = 'hard_dup'
UNION ALL SELECT 'partition', count(*), 'admit_and_sum' FROM kinds WHERE kind = 'partition'
UNION ALL
SELECT 'partition_with_zero_lot', count(*), 'admit_with_flag'
FROM kinds
WHERE kind = 'partition' AND n_zero_gross > 0
UNION ALL SELECT 'zero_conflict', count(*), 'reject_zero_copy' FROM kinds WHERE kind = 'zero'
UNION ALL SELECT 'other_conflict', count(*), 'quarantine' FROM kinds WHERE kind = 'other'
UNION ALL SELECT 'handoff', count(*), 'admit_with_flag' FROM id_handoffs
UNION ALL SELECT 'zero_flap', count(*), 'admit_with_flag' FROM holding_zero_flaps
UNION ALL
SELECT 'missing_identity', count(*), 'admit_with_flag' FROM delivered_lots WHERE raw_key IS NULL
