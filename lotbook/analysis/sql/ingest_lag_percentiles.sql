-- The exact median and 95th percentile of each institution's lag, read off the sorted lags.
-- uses: arrival_lags
WITH sorted AS (
    SELECT institution_name, list(seconds / 60 ORDER BY seconds) AS minutes
    FROM arrival_lags
    WHERE feed = 'positions'
    GROUP BY ALL
), interpolated AS (
    SELECT
        *,
        [
            minutes[floor(place)::INT]
                + (minutes[ceil(place)::INT] - minutes[floor(place)::INT]) * (place % 1)::DOUBLE
            FOR place IN [1 + 0.5 * (len(minutes) - 1), 1 + 0.95 * (len(minutes) - 1)]
        ] AS percentiles
    FROM sorted
)
SELECT
    institution_name,
    len(minutes) AS row_count,
    percentiles[1] AS median_lag_minutes,
    percentiles[2] AS p95_lag_minutes
FROM interpolated
