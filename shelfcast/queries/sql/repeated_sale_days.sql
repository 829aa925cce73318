SELECT
    sku_id,
    data_date,
    count(*) AS sale_rows,
    count(*) FILTER (copy = 1) AS distinct_rows,
    coalesce(sum(goods_num), 0)::BIGINT AS units,
    coalesce(sum(goods_num) FILTER (copy = 1), 0)::BIGINT AS distinct_units
FROM (
    SELECT *, row_number() OVER (PARTITION BY sku_id, data_date, goods_num, price_text, list_price_text) AS copy
    FROM sales
    WHERE sku_id IS NOT NULL AND data_date IS NOT NULL
)
GROUP BY ALL
HAVING sale_rows > 1
