-- Customers by their number of accounts.
WITH accounts AS (SELECT DISTINCT party_id, account_id FROM raw_positions)
SELECT accounts_per_customer, count(*) AS customer_count
FROM (SELECT count(*) AS accounts_per_customer FROM accounts GROUP BY party_id)
GROUP BY ALL
