WITH established AS (
    SELECT own_week, sum(units) AS week_units
    FROM dense_sales JOIN forecast_targets USING (sku_id)
    WHERE oldest_week >= 14
    GROUP BY ALL
)
SELECT
    lag,
    own_week,
    coalesce(week_units, 0)::BIGINT AS units,
    CASE WHEN units > 0 THEN (SELECT avg(week_units) FROM established WHERE own_week <= 7) / units
        END AS observed_factor,
    tenths / 10 AS fixed_factor
FROM frame_lags LEFT JOIN established USING (own_week)
WHERE frame = 'train'
