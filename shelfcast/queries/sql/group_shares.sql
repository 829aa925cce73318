SELECT
    sku_id, frame, win, sales_win,
    goods_total, cat1_total, path_total, brand_total,
    goods_share, cat1_share, path_share, brand_share
FROM group_lags
