SELECT sku_id, week1, week2, week3, week4, week5 FROM scored_targets
