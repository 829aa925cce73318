SELECT
    data_date,
    coalesce(sum(goods_num), 0)::BIGINT AS units,
    coalesce(sum(goods_num * goods_price::DECIMAL(38, 4)), 0) AS revenue,
    count(DISTINCT sku_id) FILTER (goods_num > 0) AS selling_skus,
    sum(units) OVER (ORDER BY data_date ROWS 6 PRECEDING) / 7 AS units_7d_mean
FROM (SELECT DATE '2018-03-16' - range::INT AS data_date FROM range(371))
LEFT JOIN sales USING (data_date)
GROUP BY data_date
QUALIFY data_date >= DATE '2017-03-17'
