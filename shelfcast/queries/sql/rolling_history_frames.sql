WITH frames AS (
    SELECT
        sku_id,
        own_week AS label_week,
        units AS label,
        list(units) OVER (PARTITION BY sku_id ORDER BY own_week ROWS BETWEEN 7 FOLLOWING AND 14 FOLLOWING) AS lags
    FROM dense_sales JOIN forecast_targets USING (sku_id)
    QUALIFY own_week <= 45 AND oldest_week >= own_week + 7
)
SELECT
    sku_id,
    label_week,
    label,
    lags[1] AS sales_win_1,
    list_sum(lags[:4])::BIGINT AS sales_win_4,
    list_sum(lags)::BIGINT AS sales_win_8,
    list_median(lags) AS median_sale,
    CASE WHEN goods_id IS NOT NULL
        THEN sales_win_8 / nullif(sum(sales_win_8) OVER (PARTITION BY goods_id, label_week), 0) END AS goods_share_8
FROM frames JOIN targets USING (sku_id)
