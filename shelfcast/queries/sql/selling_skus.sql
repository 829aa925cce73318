SELECT
    cat_level1_id,
    sold_week - lag AS own_week,
    count(DISTINCT sku_id) FILTER (lag = 0) AS week_skus,
    count(DISTINCT sku_id) AS window_skus
FROM (
    SELECT cat_level1_id, sku_id, own_week AS sold_week, unnest(range(8))::INT AS lag
    FROM sales JOIN catalog USING (sku_id)
    WHERE goods_num > 0 AND own_week IS NOT NULL
)
GROUP BY ALL
HAVING week_skus > 0
