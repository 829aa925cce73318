"""Exact ranks and percentiles in groups of any size.

Rather than sorting a group's rows, rows are counted per value and a window runs over the counts.
For integers that window stays small: the absolute values of k distinct integers sum to at least
about k^2/4, so a trillion units yield at most two million distinct values.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    floor,
    lit,
    nvl,
    row_number,
    spark_partition_id,
    struct,
)

from shelfcast.functions.aggregates import total
from shelfcast.operators.joins import lookup
from shelfcast.sources.scratch import materialize
from shelfcast.sources.tables import small_table


def with_average_rank(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Add the 1-based `rank` of an integer column, and the group's `ranked_rows` count.

    Ties get the average rank. Rows with a null value or group key are not ranked and get nulls.
    """
    counts = (
        df.dropna(subset=[*group_cols, value_col])
        .groupBy(*group_cols, value_col)
        .count()
    )
    preceding_count, total_count = _running_counts(group_cols, value_col)
    ranks = counts.select(
        *group_cols,
        value_col,
        (preceding_count + expr("(count + 1) / 2")).alias("rank"),
        total_count.alias("ranked_rows"),
    )
    return lookup(df, ranks, [*group_cols, value_col])


def with_running_total(
    df: DataFrame, order_by: Sequence[Column], amount: str
) -> DataFrame:
    """Add `place` (1-based row number), `running_total` and `grand_total` for a strict ordering.

    Rows are range-partitioned to avoid a single-task sort. Each partition is offset by the totals
    of the preceding ones, which are collected to the driver as one row per shuffle partition.
    """
    partitioned_df = df.repartitionByRange(*order_by).withColumn(
        "range", spark_partition_id()
    )
    # Range boundaries are sampled, so materialize to keep them consistent across both reads.
    partitioned_df = materialize(partitioned_df, "ranges")
    totals = partitioned_df.groupBy("range").agg(
        F.count("*").alias("rows"), total(amount, "amount")
    )
    offsets, row_offset, grand_total = [], 0, 0
    for partition_id, count, subtotal in sorted(totals.collect()):
        offsets.append((partition_id, row_offset, grand_total))
        row_offset = row_offset + count
        grand_total = grand_total + subtotal
    window = Window.partitionBy("range").orderBy(*order_by)
    offsets_df = small_table(df.sparkSession, offsets, totals.schema.toDDL())
    return lookup(partitioned_df, offsets_df, ["range"]).select(
        *df.columns,
        (col("rows") + row_number().over(window)).alias("place"),
        (col("amount") + F.sum(expr(amount)).over(window)).alias("running_total"),
        lit(grand_total).alias("grand_total"),
    )


def weighted_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    weight: str,
    percentiles: Sequence[int],
) -> DataFrame:
    """Return, per group and `pct`, the smallest value whose cumulative weight reaches `pct`%.

    The values are decimals, so the search has two steps: find the integer part that contains the
    percentile, then search the values with that integer part. Null group keys are included.
    """
    counts = (
        df.filter(f"{value_col} IS NOT NULL")
        .groupBy(*group_cols, value_col)
        .agg(total(weight, "count"))
        .select(
            struct(*group_cols).alias("key"),
            floor(value_col).alias("whole"),
            value_col,
            "count",
        )
    )
    preceding_weight, total_weight = _running_counts(["key"], "whole")
    percentile_buckets = (
        counts.groupBy("key", "whole")
        .agg(total("count"))
        .withColumns({"below": preceding_weight, "total_weight": total_weight})
        .withColumn("pct", explode(lit(list(percentiles))))
        .withColumn(
            "place", expr("greatest((total_weight * pct + 99) div 100, 1) - below")
        )
        .filter("place BETWEEN 1 AND count")
        .drop("count", "below")
    )
    preceding_weight, _ = _running_counts(["key", "whole", "pct"], value_col)
    return (
        counts.join(percentile_buckets.hint("merge"), ["key", "whole"])
        .withColumn("below", preceding_weight)
        .filter("place - below BETWEEN 1 AND count")
        .select("key.*", "pct", "total_weight", value_col)
    )


def _running_counts(group_cols: Sequence[str], value_col: str) -> tuple[Column, Column]:
    """Return window sums of `count` over the group's smaller values and over the entire group."""
    window = Window.partitionBy(*group_cols).orderBy(value_col)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return nvl(F.sum("count").over(preceding_window), lit(0)), F.sum("count").over(
        full_window
    )
