-- Deliveries per investment type and transaction type.
SELECT
    investment_type,
    if(json_valid(transaction_json), transaction_json, NULL) ->> 'transactionType'
        AS transaction_type,
    count(*) AS record_count,
    count(*) FILTER (payload_source = 'transactions-current') AS current_count
FROM raw_transactions
GROUP BY ALL
