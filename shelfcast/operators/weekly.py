"""Weekly totals in long and wide format.

Every aggregation combines map-side, so a skewed SKU or product shuffles only a few rows per input
split. Wide schemas come from an explicit list of weeks and are never inferred from the data.
"""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    expr,
    map_from_entries,
    struct,
    when,
)

from shelfcast.functions.aggregates import total
from shelfcast.functions.series import array_of, elementwise
from shelfcast.operators.facts import filter_valid_facts
from shelfcast.operators.reshape import arrays_to_columns
from shelfcast.schemas import ACTIVITY_COUNTS

# Facts arrive by day, so an input split has few rows per key and partial aggregation saves little.
# Above this many cells per key, two shuffles of narrow rows move less data than one of sparse rows.
MAX_CELLS_IN_ONE_SHUFFLE = 32


def weekly_sales(sales: DataFrame) -> DataFrame:
    """Return units sold and row counts per SKU and week. Weeks with no rows are omitted."""
    by_week = filter_valid_facts(sales, "sku_id").groupBy("sku_id", "own_week")
    return by_week.agg(total("goods_num"), count("*").alias("sale_rows"))


def weekly_activity(
    activity: DataFrame, metrics: Sequence[str] = ACTIVITY_COUNTS
) -> DataFrame:
    """Sum the activity metrics per product and week. Weeks with no rows are omitted."""
    return (
        filter_valid_facts(activity, "goods_id")
        .groupBy("goods_id", "own_week")
        .agg(*map(total, metrics))
    )


def daily_totals(facts: DataFrame, key: str, value_col: str, anchor: date) -> DataFrame:
    """Return `days`, the seven daily totals per key and week, with null for days with no rows.

    Days are indexed backwards, like weeks: element i is `7 * own_week + i` days before the anchor.
    """
    days = elementwise(
        f"sum(coalesce({value_col}, 0)) FILTER (WHERE weekday = {{i}})", 7
    )
    return (
        filter_valid_facts(facts, key)
        .withColumn("weekday", expr(f"pmod(datediff(DATE '{anchor}', data_date), 7)"))
        .groupBy(key, "own_week")
        .agg(days.alias("days"))
    )


def weekly_series(
    value_col: str, weeks: Iterable[int], condition: str = "true"
) -> Column:
    """Aggregate `value_col` into an array of totals for the given weeks.

    Missing data is distinct from zero. If a group has a dated row matching `condition` in any week,
    its empty weeks are zero-filled; otherwise the array is null.
    """
    sums = (
        f"coalesce(sum({value_col}) FILTER (WHERE own_week = {week}), 0)"
        for week in weeks
    )
    return when(expr(f"count(own_week) FILTER (WHERE {condition}) > 0"), array_of(sums))


def sales_series(sales: DataFrame, weeks: Sequence[int]) -> DataFrame:
    """Return the `sales` array for `weeks` and the `oldest_week` of each SKU with a dated sale."""
    is_wide = len(weeks) > MAX_CELLS_IN_ONE_SHUFFLE
    df = (
        weekly_sales(sales).repartition("sku_id")
        if is_wide
        else filter_valid_facts(sales, "sku_id")
    )
    return df.groupBy("sku_id").agg(
        weekly_series("goods_num", weeks).alias("sales"),
        F.max("own_week").alias("oldest_week"),
    )


def whole_sales_series(sales: DataFrame, padding: int) -> DataFrame:
    """Like `sales_series`, but from week 0 to `padding` weeks before each SKU's `oldest_week`."""
    weeks = f"sequence(0, greatest(oldest_week, 0) + {padding})"
    return (
        weekly_sales(sales)
        .repartition("sku_id")
        .groupBy("sku_id")
        .agg(
            map_from_entries(collect_list(struct("own_week", "goods_num"))).alias(
                "sold"
            ),
            F.max("own_week").alias("oldest_week"),
        )
        .selectExpr(
            "sku_id",
            f"transform({weeks}, w -> nvl(sold[w], 0)) AS sales",
            "oldest_week",
        )
    )


def activity_series(
    activity: DataFrame, weeks: Sequence[int], metrics: Sequence[str] = ACTIVITY_COUNTS
) -> DataFrame:
    """Return one array per metric over the given weeks, for each product with dated activity."""
    if len(weeks) * len(metrics) > MAX_CELLS_IN_ONE_SHUFFLE:
        df = weekly_activity(activity, metrics).repartition("goods_id")
    else:
        df = filter_valid_facts(activity, "goods_id")
    series = [weekly_series(metric, weeks).alias(metric) for metric in metrics]
    return df.groupBy("goods_id").agg(*series)


def sales_pivot(sales: DataFrame, weeks: Sequence[int]) -> DataFrame:
    """Pivot sales to one row per SKU, with a `sales_<week>` column for each of `weeks`."""
    return arrays_to_columns(
        sales_series(sales, weeks).select("sku_id", "sales"), weeks
    )


def activity_pivot(
    activity: DataFrame, weeks: Sequence[int], metrics: Sequence[str] = ACTIVITY_COUNTS
) -> DataFrame:
    """Pivot to one row per product and metric, with a `week_<week>` column for each of `weeks`."""
    series_df = activity_series(activity, weeks, metrics)
    map_args = ", ".join(f"'{metric}', {metric}" for metric in metrics)
    long_df = series_df.selectExpr(
        "goods_id", f"explode(map({map_args})) AS (measure, week)"
    )
    return arrays_to_columns(long_df, weeks)
