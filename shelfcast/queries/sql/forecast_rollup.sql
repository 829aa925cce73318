SELECT
    level,
    member,
    count(*) AS skus,
    count(f.week1) AS forecast_skus,
    coalesce(sum(f.week1), 0) AS week1,
    coalesce(sum(f.week2), 0) AS week2,
    coalesce(sum(f.week3), 0) AS week3,
    coalesce(sum(f.week4), 0) AS week4,
    coalesce(sum(f.week5), 0) AS week5,
    coalesce(sum((f.week1 + f.week2 + f.week3 + f.week4 + f.week5) * goods_price), 0) AS revenue
FROM (
    SELECT
        *,
        unnest(['goods', 'brand', 'cat1', 'all']) AS level,
        unnest([goods_id, brand_id, cat_level1_id::VARCHAR, 'all']) AS member
    FROM scored_targets LEFT JOIN prices USING (sku_id)
) f
GROUP BY ALL
