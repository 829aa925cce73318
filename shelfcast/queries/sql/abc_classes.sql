WITH revenues AS (
    SELECT
        sku_id,
        sku_id IN (FROM forecast_targets) AS is_target,
        coalesce(sum(goods_num::DECIMAL(19, 0) * goods_price), 0)::DECIMAL(38, 4) AS revenue
    FROM sales FULL JOIN forecast_targets USING (sku_id)
    WHERE sku_id IS NOT NULL
    GROUP BY sku_id
),
placed AS (
    SELECT
        *,
        row_number() OVER by_revenue AS place,
        sum(greatest(revenue, 0)) OVER by_revenue AS so_far,
        sum(greatest(revenue, 0)) OVER () AS total
    FROM revenues
    WINDOW by_revenue AS (ORDER BY revenue DESC, sku_id)
)
SELECT
    sku_id, is_target, revenue, place,
    so_far / nullif(total, 0) AS cumulative_share,
    CASE
        WHEN so_far - greatest(revenue, 0) < 0.8 * total THEN 'A'
        WHEN so_far - greatest(revenue, 0) < 0.95 * total THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM placed
