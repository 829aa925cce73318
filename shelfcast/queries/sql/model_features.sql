SELECT
    sku_id, frame, label, decay_score, mean_sale, median_sale, goods_price, discount, onsale,
    sales_win[1] AS sales_win_1, goods_share[1] AS goods_share_1, path_share[1] AS path_share_1,
    sales_win[2] AS sales_win_2, goods_share[2] AS goods_share_2, path_share[2] AS path_share_2,
    sales_win[3] AS sales_win_3, goods_share[3] AS goods_share_3, path_share[3] AS path_share_3,
    sales_win[4] AS sales_win_4, goods_share[4] AS goods_share_4, path_share[4] AS path_share_4,
    sales_win[5] AS sales_win_5, goods_share[5] AS goods_share_5, path_share[5] AS path_share_5,
    sales_win[6] AS sales_win_6, goods_share[6] AS goods_share_6, path_share[6] AS path_share_6,
    sales_win[7] AS sales_win_7, goods_share[7] AS goods_share_7, path_share[7] AS path_share_7,
    sales_win[8] AS sales_win_8, goods_share[8] AS goods_share_8, path_share[8] AS path_share_8
FROM features
