WITH product_units AS (
    SELECT goods_id, own_week, sum(units)::BIGINT AS units
    FROM sales_weeks JOIN goods_sku_relation USING (sku_id)
    WHERE goods_id IS NOT NULL
    GROUP BY ALL
),
funnel AS (
    SELECT
        goods_id,
        own_week,
        coalesce(goods_click, 0) AS goods_click,
        coalesce(cart_click, 0) AS cart_click,
        coalesce(favorites_click, 0) AS favorites_click,
        coalesce(sales_uv, 0) AS sales_uv,
        coalesce(units, 0) AS units
    FROM activity_weeks FULL JOIN product_units USING (goods_id, own_week)
)
SELECT
    *,
    cart_click / nullif(goods_click, 0) AS cart_rate,
    sales_uv / nullif(goods_click, 0) AS buy_rate,
    units / nullif(sales_uv, 0) AS units_per_buyer
FROM funnel
