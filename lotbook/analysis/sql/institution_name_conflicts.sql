-- Institution ids with several names, and names with several ids.
WITH pairs (conflict, value, counterpart) AS (
    SELECT 'id_has_many_names', institution_id, institution_name FROM raw_positions
    UNION
    SELECT 'name_has_many_ids', institution_name, institution_id FROM raw_positions
)
SELECT
    conflict, value,
    count(*) AS counterpart_count,
    list(counterpart ORDER BY counterpart) AS counterparts
FROM pairs
GROUP BY ALL
HAVING count(*) > 1
