WITH product_units AS (
    SELECT goods_id, own_week AS sale_week, sum(units) AS units
    FROM sales_weeks JOIN goods_sku_relation USING (sku_id)
    GROUP BY ALL
),
leads AS (
    SELECT *, unnest(range(8))::INT AS lead_weeks
    FROM dense_activity UNPIVOT (amount FOR metric IN (goods_click, cart_click, favorites_click, sales_uv))
)
SELECT
    cat_level1_id,
    metric,
    lead_weeks,
    count(*) AS pairs,
    CASE WHEN count(DISTINCT amount) > 1 AND count(DISTINCT coalesce(units, 0)) > 1
        THEN corr(amount, coalesce(units, 0)) END AS correlation
FROM (SELECT *, own_week - lead_weeks AS sale_week FROM leads WHERE sale_week BETWEEN 0 AND 7)
JOIN goods_info USING (goods_id)
LEFT JOIN product_units USING (goods_id, sale_week)
GROUP BY ALL
