-- The delivered holdings with a retired and a late-born id.
-- uses: delivered_lots
WITH ids AS (
    SELECT
        product_family, account_id, raw_key,
        min(snapshot_created_at) AS appeared,
        max(snapshot_created_at) AS vanished,
        nullif(appeared, min(appeared) OVER same_key) AS born_late,
        nullif(vanished, max(vanished) OVER same_key) AS retired
    FROM delivered_lots
    WHERE raw_key IS NOT NULL
    GROUP BY product_family, account_id, raw_key, investment_id
    WINDOW same_key AS (PARTITION BY product_family, account_id, raw_key)
)
SELECT
    product_family, account_id, raw_key,
    count(*) AS n_ids,
    max(retired) AS retired_last,
    min(born_late) AS lateborn_first,
    min(born_late) <= max(retired) AS overlapping
FROM ids
GROUP BY ALL
HAVING overlapping IS NOT NULL
