-- Values that contradict half of their balances or more, in at least three investments.
-- uses: stage_position_balances
WITH balances AS (
    SELECT
        *,
        nullif(abs(ifnull(price_factor, 1)), 0) AS shares,
        abs(gross_amount * ifnull(price_factor, 1) - quantity * price) AS gap
    FROM stage_position_balances
), carried (field, value, investment_id, institution_id, contradicts) AS (
    SELECT
        'quantity', quantity, investment_id, institution_id,
        gross_amount <> 0 AND gap > 0.02 * shares AND 200 * gap > abs(gross_amount) * shares
    FROM balances
    UNION ALL
    SELECT
        'financial_transaction_tax_amount', financial_transaction_tax_amount, investment_id,
        institution_id,
        financial_transaction_tax_amount <> 0
            AND gross_amount - net_amount - ifnull(income_tax_amount, 0) BETWEEN -0.02 AND 0.02
    FROM balances
)
SELECT
    field, value,
    count(*) FILTER (contradicts) AS records,
    count(DISTINCT investment_id) FILTER (contradicts) AS investment_count,
    count(DISTINCT institution_id) FILTER (contradicts) AS institution_count,
    count(*) FILTER (contradicts) / count(*) AS contradicting_share
FROM carried
WHERE value IS NOT NULL
GROUP BY ALL
HAVING investment_count >= 3 AND contradicting_share >= 0.5
