"""Predefined queries over a directory of input tables.

Each takes `(spark, data_dir, config)` and returns a DataFrame. Queries expressible in plain SQL have
an equivalent for the default config in `sql/<query name>.sql`, and tests check that results match.
"""
