-- Delivered values that a repair corrects or removes.
-- uses: stage_position_details
WITH delivered AS (
    UNPIVOT (
        SELECT
            product_family, issuer_cnpj, debtor_cnpj, fund_cnpj, ticker, product_name, indexer,
            if(product_family = 'funds', NULL, isin_code) AS isin_code,
            purchase_date::TEXT AS purchase_date
        FROM stage_position_details
    ) ON COLUMNS(* EXCLUDE (product_family)) INTO NAME field VALUE value
), repaired AS (
    SELECT
        *,
        CASE
            WHEN suffix(field, 'cnpj')
                THEN nullif(regexp_extract(value, '^(\d{14})(\.\d+)?$', 1), '')
            WHEN field = 'indexer' THEN if(value = 'IPC-A', 'IPCA', value)
            WHEN field = 'purchase_date' THEN nullif(nullif(value, '0001-01-01'), '1970-01-01')
            ELSE nullif(trim(value, ' '), '')
        END AS mended
    FROM delivered
)
SELECT product_family, field, count(mended) AS recovered, count(*) - count(mended) AS removed
FROM repaired
WHERE mended IS DISTINCT FROM value
GROUP BY ALL
