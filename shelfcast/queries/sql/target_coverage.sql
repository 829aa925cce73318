SELECT
    sku_id,
    EXISTS (FROM goods_sku_relation r WHERE r.sku_id = t.sku_id AND r.goods_id IS NOT NULL) AS mapped,
    goods_id IS NOT NULL AS catalogued,
    EXISTS (FROM sales_weeks s WHERE s.sku_id = t.sku_id) AS has_sales,
    EXISTS (FROM sales_weeks s WHERE s.sku_id = t.sku_id AND own_week BETWEEN 0 AND 14) AS has_recent_sales,
    EXISTS (FROM prices p WHERE p.sku_id = t.sku_id AND goods_price IS NOT NULL) AS has_price,
    EXISTS (FROM activity_weeks a WHERE a.goods_id = t.goods_id) AS has_activity,
    EXISTS (FROM listings l WHERE l.goods_id = t.goods_id AND open_date IS NOT NULL) AS has_listing_date
FROM targets t
