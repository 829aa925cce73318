SELECT sku_id, frame, win, sales_win, cart_win, favorites_win, uv_win FROM all_lags
