-- Conflicting lots by side and history.
-- uses: conflict_member_history
SELECT
    product_family, side,
    count(*) FILTER (history = 'first_appearance') AS first_appearance,
    count(*) FILTER (history = 'frozen') AS frozen,
    count(*) FILTER (history = 'moving') AS moving
FROM conflict_member_history
GROUP BY ALL
