SELECT goods_id, count(t.sku_id) AS target_skus, count(*) AS all_skus
FROM goods_sku_relation r LEFT JOIN forecast_targets t ON t.sku_id = r.sku_id
WHERE goods_id IS NOT NULL
GROUP BY ALL
HAVING target_skus > 0
