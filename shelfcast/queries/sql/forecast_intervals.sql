WITH banded AS (
    SELECT *, round(2 * log2(1 + greatest(forecast, 0))) AS band
    FROM (
        SELECT horizon, forecast, actual FROM all_replays
        WHERE origin_week <= (SELECT max(oldest_week) - 14 FROM sold_skus JOIN forecast_targets USING (sku_id))
        UNION ALL BY NAME
        SELECT sku_id, horizon, week1 * horizon_factor AS forecast
        FROM (SELECT *, unnest(range(1, 6))::INT AS horizon FROM scored_targets WHERE week1 IS NOT NULL)
        JOIN horizons USING (horizon)
    )
),
bands AS (
    SELECT horizon, band, if(count(actual) >= 50, band, NULL) AS full_band FROM banded GROUP BY horizon, band
),
pooled AS (
    FROM banded JOIN (
        SELECT horizon, band, coalesce(
            max(full_band) OVER (PARTITION BY horizon ORDER BY band),
            min(full_band) OVER (PARTITION BY horizon),
            0) AS pool
        FROM bands
    ) USING (horizon, band)
),
placed AS (
    SELECT
        horizon,
        pool,
        (actual / greatest(forecast, 1))::DECIMAL(22, 3) AS ratio,
        row_number() OVER (PARTITION BY horizon, pool ORDER BY ratio) AS place,
        count(*) OVER (PARTITION BY horizon, pool) AS cases
    FROM pooled
    WHERE actual IS NOT NULL
),
outcomes AS (
    SELECT
        horizon,
        pool,
        cases,
        min(ratio) FILTER (place * 100 >= cases * 10) AS low,
        min(ratio) FILTER (place * 100 >= cases * 50) AS middle,
        min(ratio) FILTER (place * 100 >= cases * 90) AS high
    FROM placed
    GROUP BY ALL
)
SELECT
    sku_id, horizon, forecast,
    coalesce(cases, 0) AS cases,
    low * greatest(forecast, 1) AS low_units,
    middle * greatest(forecast, 1) AS median_units,
    high * greatest(forecast, 1) AS high_units
FROM pooled LEFT JOIN outcomes USING (horizon, pool)
WHERE sku_id IS NOT NULL
