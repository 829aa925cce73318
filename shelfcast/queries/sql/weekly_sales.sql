SELECT sku_id, own_week, units AS goods_num, sale_rows FROM sales_weeks
