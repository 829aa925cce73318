SELECT *
FROM (SELECT sku_id, own_week, units FROM dense_sales)
PIVOT (max(units) FOR own_week IN (
    0 AS sales_0, 1 AS sales_1, 2 AS sales_2, 3 AS sales_3, 4 AS sales_4, 5 AS sales_5,
    6 AS sales_6, 7 AS sales_7, 8 AS sales_8, 9 AS sales_9, 10 AS sales_10, 11 AS sales_11,
    12 AS sales_12, 13 AS sales_13, 14 AS sales_14, 15 AS sales_15, 16 AS sales_16, 17 AS sales_17,
    18 AS sales_18, 19 AS sales_19, 20 AS sales_20, 21 AS sales_21, 22 AS sales_22, 23 AS sales_23,
    24 AS sales_24, 25 AS sales_25, 26 AS sales_26, 27 AS sales_27, 28 AS sales_28, 29 AS sales_29,
    30 AS sales_30, 31 AS sales_31, 32 AS sales_32, 33 AS sales_33, 34 AS sales_34, 35 AS sales_35,
    36 AS sales_36, 37 AS sales_37, 38 AS sales_38, 39 AS sales_39, 40 AS sales_40, 41 AS sales_41,
    42 AS sales_42, 43 AS sales_43, 44 AS sales_44, 45 AS sales_45, 46 AS sales_46, 47 AS sales_47,
    48 AS sales_48, 49 AS sales_49, 50 AS sales_50, 51 AS sales_51
))
