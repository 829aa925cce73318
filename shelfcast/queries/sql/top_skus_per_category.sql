SELECT
    cat_path,
    (row_number() OVER (PARTITION BY cat_path ORDER BY units DESC, sku_id))::INT AS place,
    sku_id,
    units,
    units / sum(units) OVER (PARTITION BY cat_path) AS path_share
FROM (SELECT sku_id, sum(units)::BIGINT AS units FROM sales_weeks WHERE own_week BETWEEN 0 AND 7 GROUP BY ALL)
JOIN catalog USING (sku_id)
WHERE units > 0
QUALIFY place <= 10
