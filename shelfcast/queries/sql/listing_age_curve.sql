SELECT
    cat_level1_id,
    floor((data_date - open_date) / 7)::INT AS age_week,
    coalesce(sum(goods_num), 0)::BIGINT AS units,
    count(DISTINCT goods_id) AS products,
    units / products AS units_per_product
FROM sales JOIN catalog USING (sku_id) JOIN listings USING (goods_id)
WHERE data_date IS NOT NULL AND open_date IS NOT NULL
GROUP BY cat_level1_id, age_week
