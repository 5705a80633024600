-- The securities that one sync delivers under several ids.
-- uses: delivered_lots
SELECT
    product_family, snapshot_id, account_id, raw_key,
    count(*) AS n_ids,
    list(investment_id ORDER BY investment_id) AS investment_ids,
    max(institution_name) AS institution_name,
    count(DISTINCT quantity) AS n_qty,
    count(DISTINCT gross_amount) AS n_gross,
    count(*) FILTER (gross_amount = 0) AS n_zero_gross,
    count(*) FILTER (gross_amount > 0) AS n_positive_gross,
    min(quantity) AS min_quantity,
    if(n_qty > 1, 'partition', if(n_gross > 1, 'conflict', 'hard_dup')) AS subclass
FROM delivered_lots
WHERE raw_key IS NOT NULL
GROUP BY product_family, snapshot_id, account_id, raw_key
HAVING n_ids > 1
