-- Duplicate groups per class, by institution and in total.
-- uses: duplicate_groups, families
WITH counted AS (
    SELECT product_family, institution_name, subclass, n_zero_gross FROM duplicate_groups
    UNION ALL
    SELECT product_family, NULL, subclass, n_zero_gross
    FROM families
    LEFT JOIN duplicate_groups USING (product_family)
)
SELECT
    product_family, institution_name,
    count(*) FILTER (subclass = 'hard_dup') AS hard_dup_groups,
    count(*) FILTER (subclass = 'partition') AS partition_groups,
    count(*) FILTER (subclass = 'conflict') AS conflict_groups,
    count(subclass) AS total_groups,
    count(*) FILTER (subclass = 'partition' AND n_zero_gross > 0) AS partition_with_zero_lot
FROM counted
GROUP BY ALL
