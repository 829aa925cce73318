WITH runs AS (
    SELECT
        sku_id,
        lag(data_date) OVER (PARTITION BY sku_id ORDER BY data_date) + 1 AS first_day,
        data_date - 1 AS last_day,
        (last_day - first_day + 1)::INT AS days
    FROM (SELECT DISTINCT sku_id, data_date FROM sales WHERE goods_num > 0 AND data_date IS NOT NULL)
    JOIN forecast_targets USING (sku_id)
    QUALIFY days >= 14
)
SELECT runs.*, coalesce(sum(goods_click), 0)::BIGINT AS goods_click
FROM runs
LEFT JOIN goods_sku_relation r USING (sku_id)
LEFT JOIN (SELECT goods_id, data_date, sum(goods_click) AS goods_click FROM activity GROUP BY ALL) a
    ON a.goods_id = r.goods_id AND a.data_date BETWEEN first_day AND last_day
GROUP BY ALL
