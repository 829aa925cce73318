WITH tallies AS (
    SELECT
        'goods_sale' AS table_name,
        count(*) AS total_rows,
        count(*) FILTER (sku_id IS NULL) AS null_id,
        count(sku_id) FILTER (sku_id NOT IN (SELECT sku_id FROM goods_sku_relation)) AS unknown_id,
        count(*) FILTER (data_date IS NULL) AS bad_date,
        count(*) FILTER (data_date > DATE '2018-03-16') AS after_anchor,
        count(*) FILTER (goods_num IS NULL) AS null_count,
        count(*) FILTER (goods_num < 0) AS negative_count,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM goods_sale)) AS repeated_row,
        count(*) FILTER (goods_price IS NULL OR orginal_shop_price IS NULL) AS bad_price
    FROM sales
    UNION ALL BY NAME
    SELECT
        'goods_daily' AS table_name,
        count(*) AS total_rows,
        count(*) FILTER (goods_id IS NULL) AS null_id,
        count(goods_id) FILTER (goods_id NOT IN (SELECT goods_id FROM goods_info)) AS unknown_id,
        count(*) FILTER (data_date IS NULL) AS bad_date,
        count(*) FILTER (data_date > DATE '2018-03-16') AS after_anchor,
        count(*) FILTER (goods_click + cart_click + favorites_click + sales_uv IS NULL) AS null_count,
        count(*) FILTER (least(goods_click, cart_click, favorites_click, sales_uv) < 0) AS negative_count,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (row_seq) FROM goods_daily)) AS repeated_row
    FROM activity
    UNION ALL BY NAME
    SELECT 'goods_sku_relation' AS table_name, count(*) AS total_rows, count(*) - count(cat_path) AS unknown_id
    FROM goods_sku_relation LEFT JOIN catalog USING (sku_id)
    UNION ALL BY NAME
    SELECT
        'goods_info' AS table_name,
        count(*) AS total_rows,
        count(*) FILTER (
            cat_level1_id + cat_level2_id + cat_level3_id + cat_level4_id + cat_level5_id IS NULL
            OR brand_id IS NULL OR goods_season IS NULL) AS null_attribute
    FROM goods_info
    UNION ALL BY NAME
    SELECT
        'forecast_targets' AS table_name,
        count(*) AS total_rows,
        count(*) FILTER (sku_id NOT IN (SELECT sku_id FROM goods_sku_relation)) AS unknown_id
    FROM forecast_targets
)
SELECT table_name, check_name, failed_rows, total_rows
FROM tallies
UNPIVOT (failed_rows FOR check_name IN (COLUMNS(* EXCLUDE (table_name, total_rows))))
