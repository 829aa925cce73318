WITH RECURSIVE
history AS (
    SELECT sku_id, own_week, oldest_week, coalesce(units, 0) AS units
    FROM (SELECT *, unnest(range(oldest_week + 1))::INT AS own_week FROM sold_skus)
    LEFT JOIN sales_weeks USING (sku_id, own_week)
),
forward_pass AS (
    SELECT *, units::DOUBLE AS level, 0.5::DOUBLE AS variance FROM history WHERE own_week = 0
    UNION ALL
    SELECT h.*, level + (variance + 1) / (variance + 2) * (h.units - level), (variance + 1) / (variance + 2)
    FROM forward_pass f JOIN history h ON h.sku_id = f.sku_id AND h.own_week = f.own_week + 1
),
backward_pass AS (
    SELECT sku_id, own_week, units, level AS smoothed FROM forward_pass WHERE own_week = oldest_week
    UNION ALL
    SELECT f.sku_id, f.own_week, f.units, level + variance / (variance + 1) * (b.smoothed - level)
    FROM backward_pass b JOIN forward_pass f ON f.sku_id = b.sku_id AND f.own_week = b.own_week - 1
)
SELECT * FROM backward_pass
