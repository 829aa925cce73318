"""Models trained on Spark: the demand model, its validation, and simpler alternatives."""
