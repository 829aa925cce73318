WITH logs AS (
    SELECT sku_id, ln((sum(goods_price) * 10000)::HUGEINT / count(*)) AS x, ln(sum(goods_num)) AS y
    FROM sales
    WHERE own_week IS NOT NULL AND goods_num > 0 AND goods_price > 0
    GROUP BY sku_id, own_week
),
centred AS (
    SELECT
        sku_id,
        x - avg(x) OVER sku AS dx,
        y - avg(y) OVER sku AS dy,
        min(x) OVER sku < max(x) OVER sku AS varies
    FROM logs
    WINDOW sku AS (PARTITION BY sku_id)
)
SELECT
    cat_level1_id,
    count(DISTINCT sku_id) AS skus,
    count(*) AS sku_weeks,
    CASE WHEN bool_or(varies) THEN sum(dx * dy) / sum(dx * dx) END AS elasticity
FROM centred JOIN catalog USING (sku_id)
GROUP BY ALL
