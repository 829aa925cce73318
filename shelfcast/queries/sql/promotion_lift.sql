WITH ratios AS (
    SELECT
        goods_id,
        own_week,
        sum(goods_num) AS units,
        sum(goods_num * goods_price) / sum(goods_num * orginal_shop_price) AS ratio
    FROM sales JOIN goods_sku_relation USING (sku_id)
    WHERE goods_num > 0 AND goods_price > 0 AND orginal_shop_price > 0
        AND goods_id IS NOT NULL AND own_week IS NOT NULL
    GROUP BY ALL
),
levels AS (
    SELECT *, ratio / median(ratio) OVER (PARTITION BY goods_id) AS level FROM ratios
),
promotions AS (
    SELECT
        goods_id,
        max(own_week) AS first_week,
        count(*)::INT AS weeks,
        sum(units)::BIGINT AS units,
        1 - avg(level) AS price_cut
    FROM (
        SELECT *, own_week - row_number() OVER (PARTITION BY goods_id ORDER BY own_week) AS run
        FROM levels
        WHERE level < 0.85
    )
    GROUP BY goods_id, run
)
SELECT *, units / (weeks * base_units) AS lift
FROM (
    SELECT p.*, avg(regular.units) AS base_units
    FROM promotions p
    LEFT JOIN levels regular ON regular.goods_id = p.goods_id AND level >= 0.85
        AND own_week BETWEEN first_week - weeks - 3 AND first_week + 4
    GROUP BY ALL
)
