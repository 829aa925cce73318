SELECT
    depth,
    if(depth = 0, 'all', array_to_string(levels[:depth], '_')) AS node,
    own_week,
    coalesce(sum(goods_num), 0)::BIGINT AS units,
    coalesce(sum(goods_num * goods_price::DECIMAL(38, 4)), 0) AS revenue,
    count(DISTINCT sku_id) AS skus
FROM (
    SELECT *, split(coalesce(cat_path, 'nan_nan_nan_nan_nan'), '_') AS levels, unnest(range(6))::INT AS depth
    FROM sales LEFT JOIN catalog USING (sku_id)
    WHERE own_week IS NOT NULL
)
GROUP BY ALL
