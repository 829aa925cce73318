SELECT sku_id, frame, mean_sale, median_sale FROM frame_summaries
