SELECT sku_id, frame, lag, own_week, sales, sales_smo, goods_click, cart_click, favorites_click, sales_uv
FROM all_lags
