SELECT
    seasons.goods_season,
    horizon,
    coalesce(sum(units) FILTER (own_week BETWEEN 52 AND 59), 0)::BIGINT AS base_units,
    coalesce(sum(units) FILTER (own_week = 46 - horizon), 0)::BIGINT AS horizon_units,
    CASE WHEN base_units > 0 THEN horizon_units / (base_units / 8) END AS observed_factor,
    CASE WHEN seasons.goods_season = 4 THEN 0.5 WHEN seasons.goods_season IN (1, 2, 3) THEN 0.9 ELSE 1 END
        * horizon_factor AS fixed_factor
FROM (SELECT DISTINCT goods_season, unnest(range(1, 6))::INT AS horizon FROM goods_info) seasons
JOIN horizons USING (horizon)
LEFT JOIN (FROM sales_weeks JOIN catalog USING (sku_id)) sold
    ON sold.goods_season IS NOT DISTINCT FROM seasons.goods_season
GROUP BY seasons.goods_season, horizon, horizon_factor
