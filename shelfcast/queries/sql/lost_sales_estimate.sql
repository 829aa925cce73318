WITH selling_days AS (
    SELECT
        sku_id,
        data_date,
        lead(data_date) OVER (PARTITION BY sku_id ORDER BY data_date) AS next_day,
        (sum(sum(goods_num)) OVER (PARTITION BY sku_id))::BIGINT AS usual_units
    FROM sales JOIN forecast_targets USING (sku_id)
    WHERE goods_num > 0 AND data_date IS NOT NULL
    GROUP BY sku_id, data_date
),
runs AS (
    SELECT
        sku_id,
        data_date + 1 AS first_day,
        coalesce(next_day - 1, DATE '2018-03-16') AS last_day,
        (last_day - first_day + 1)::INT AS days,
        next_day IS NULL AS ongoing,
        usual_units
    FROM selling_days
    WHERE days >= 14
),
clicked AS (
    SELECT
        runs.* EXCLUDE (usual_units),
        coalesce(sum(clicks) FILTER (day BETWEEN first_day AND last_day), 0)::BIGINT AS goods_click,
        usual_units,
        coalesce(sum(clicks) FILTER (day NOT BETWEEN first_day AND last_day), 0)::BIGINT AS usual_clicks
    FROM runs
    LEFT JOIN goods_sku_relation USING (sku_id)
    LEFT JOIN (SELECT goods_id, data_date AS day, sum(goods_click) AS clicks FROM activity GROUP BY ALL)
        USING (goods_id)
    GROUP BY ALL
)
SELECT
    *,
    if(usual_clicks > 0, usual_units / usual_clicks, NULL) AS conversion,
    conversion * goods_click AS expected_units,
    usual_clicks > 0 AND usual_units::HUGEINT * goods_click >= 10 * usual_clicks AS likely_stockout,
    if(likely_stockout, expected_units, 0) AS lost_units
FROM clicked
