"""Reports on input data quality, sales history and forecast accuracy."""
