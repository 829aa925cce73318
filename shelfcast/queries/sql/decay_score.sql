SELECT sku_id, frame, decay_score FROM frame_summaries
