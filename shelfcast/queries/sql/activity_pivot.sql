SELECT *
FROM (
    SELECT * FROM dense_activity
    UNPIVOT (amount FOR measure IN (goods_click, cart_click, favorites_click, sales_uv))
)
PIVOT (max(amount) FOR own_week IN (
    0 AS week_0, 1 AS week_1, 2 AS week_2, 3 AS week_3, 4 AS week_4, 5 AS week_5, 6 AS week_6,
    7 AS week_7, 8 AS week_8, 9 AS week_9, 10 AS week_10, 11 AS week_11, 12 AS week_12,
    13 AS week_13, 14 AS week_14
))
