SELECT sku_id, frame, win, cat_path, sales_win, path_rank FROM group_lags
