SELECT
    sku_id,
    cat_level1_id,
    units,
    (rank() OVER ranked - 1 + count(*) OVER ranked) / 2 / count(*) OVER (PARTITION BY cat_level1_id) AS percentile
FROM (SELECT sku_id, sum(units)::BIGINT AS units FROM dense_sales WHERE own_week <= 7 GROUP BY ALL)
JOIN catalog USING (sku_id)
WHERE cat_level1_id IS NOT NULL
WINDOW ranked AS (PARTITION BY cat_level1_id ORDER BY units)
