"""The two join helpers used throughout the library. Neither forces a broadcast."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def join_reduced(
    left: DataFrame, right: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Sort-merge join dimensions or pre-aggregated facts with few rows per key (no skew).

    Without the hint, the planner estimates sizes from compressed input files and may broadcast
    millions of rows. Both sides grow with the catalog, so neither is broadcast.
    """
    return left.join(right.hint("merge"), key, how)


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `rows` to a lookup `table` that has one row per key. Null keys never match.

    Adaptive query execution broadcasts `table` if its runtime size allows, and otherwise splits
    skewed keys of `rows` across tasks. Skew handling requires both sides to come directly from a
    shuffle, which is not the case if `table` was just grouped or joined on the same keys. The
    null-safe comparison changes the partitioning expressions, forcing a new shuffle of `table`.
    """
    key_aliases = {key: f"lookup_{key}" for key in keys}
    non_null_df = table.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys))
    condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return rows.join(non_null_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )
