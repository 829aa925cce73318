SELECT sku_id, frame, win, click_win, goods_click_win, sales_per_click, click_share FROM all_lags
