-- The reissued copies, each with its survivor.
-- uses: judged_movements
SELECT
    product_family, transaction_id, account_id, holding_key, investment_id, transaction_date,
    quantity, gross_amount, kept_investment_id,
    (
        SELECT min(kept.transaction_id)
        FROM judged_movements AS kept
        WHERE kept.event = twin.event AND kept.investment_id = twin.kept_investment_id
    ) AS kept_transaction_id
FROM judged_movements AS twin
WHERE reissued AND investment_id <> kept_investment_id
