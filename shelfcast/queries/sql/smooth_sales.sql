SELECT *
FROM (SELECT sku_id, own_week, sales_smo FROM sales_lags)
PIVOT (max(sales_smo) FOR own_week IN (
    0 AS sales_smo_0, 1 AS sales_smo_1, 2 AS sales_smo_2, 3 AS sales_smo_3, 4 AS sales_smo_4,
    5 AS sales_smo_5, 6 AS sales_smo_6, 7 AS sales_smo_7, 8 AS sales_smo_8, 9 AS sales_smo_9,
    10 AS sales_smo_10, 11 AS sales_smo_11, 12 AS sales_smo_12, 13 AS sales_smo_13,
    14 AS sales_smo_14
))
