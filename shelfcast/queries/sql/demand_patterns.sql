SELECT
    sku_id,
    count(units) AS selling_weeks,
    (max(own_week) + 1) / count(units) AS mean_interval,
    (count(units) * sum(units ** 2) - sum(units) ** 2) / sum(units) ** 2 AS size_variation,
    CASE
        WHEN selling_weeks = 0 THEN 'no_demand'
        WHEN selling_weeks = 1 THEN 'sold_once'
        WHEN mean_interval <= 1.32 AND size_variation <= 0.49 THEN 'smooth'
        WHEN mean_interval <= 1.32 THEN 'erratic'
        WHEN size_variation <= 0.49 THEN 'intermittent'
        ELSE 'lumpy'
    END AS pattern
FROM forecast_targets
LEFT JOIN (FROM sales_weeks WHERE own_week >= 0 AND units > 0) USING (sku_id)
GROUP BY sku_id
