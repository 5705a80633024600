-- The admitted fixed-income lots.
-- uses: judged_lots
SELECT *
FROM judged_lots
WHERE admission = 'admit' AND product_family NOT IN ('funds', 'variable_incomes')
