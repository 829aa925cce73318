SELECT sku_id, frame, win, cat_path, sales_win, path_mean, path_deviation FROM group_lags
