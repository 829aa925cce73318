"""Incrementally upsert overlapping sales batches into a weekly sales table.

A batch overwrites the existing data for its date range, which may start mid-week. Each SKU-week
therefore stores its seven daily totals, with null for days that have no rows.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from shelfcast.config import DEFAULTS, ForecastConfig
from shelfcast.functions.series import elementwise
from shelfcast.operators.facts import filter_valid_facts, tag_weeks
from shelfcast.operators.partitions import repartition_by_keys
from shelfcast.operators.weekly import daily_totals
from shelfcast.sources.upsert import (
    UpsertTable,
    ensure_table_metadata,
    read_upsert_table,
)

_DAY_OFFSETS = range(7)
_MERGE_KEYS = ("own_week", "sku_id")


@dataclass(frozen=True)
class Delivery:
    """A uniquely named batch of all raw sales rows from `first_day` to `last_day`, inclusive."""

    name: str
    sales: DataFrame
    first_day: date = date.min
    last_day: date = date.max


def merge_sales_batch(
    batch: Delivery, table_dir: str, config: ForecastConfig = DEFAULTS
) -> None:
    """Upsert a batch, rewriting only the weeks it covers.

    The merge is idempotent by batch name and safe to retry after an interruption. It fails on any
    row outside the batch's date range, since that row would be either lost or double-counted.
    """
    min_days_ago = (config.anchor - batch.last_day).days
    max_days_ago = (config.anchor - batch.first_day).days
    day_range_sql = f"BETWEEN {min_days_ago} AND {max_days_ago}"
    spark = batch.sales.sparkSession
    ensure_table_metadata(
        spark, table_dir, f"merged sales in weeks back from {config.anchor}"
    )
    UpsertTable(spark, table_dir, _MERGE_KEYS).upsert(
        batch.name,
        changes=_aggregate_batch_by_week(batch.sales, day_range_sql, config.anchor),
        reach=col("own_week").between(min_days_ago // 7, max_days_ago // 7),
        combine=lambda df: _overwrite_covered_days(df, day_range_sql, batch.name),
    )


def read_merged_weeks(
    spark: SparkSession, table_dir: str, latest_batch_name: str
) -> DataFrame:
    """Read weekly units with their status in the latest batch: 'inserted', 'updated' or 'kept'."""
    is_rewritten = col("delivery") == latest_batch_name
    units_before = when(is_rewritten, col("units_before")).otherwise(col("units"))
    return (
        read_upsert_table(spark, table_dir)
        .filter("units IS NOT NULL")
        .withColumn("units_before", units_before)
        .selectExpr(
            "sku_id",
            "own_week",
            "units_before",
            "units",
            """CASE
                WHEN units_before IS NULL THEN 'inserted'
                WHEN units_before <> units THEN 'updated'
                ELSE 'kept'
            END AS status""",
        )
    )


def _aggregate_batch_by_week(
    sales_df: DataFrame, day_range_sql: str, anchor: date
) -> DataFrame:
    is_out_of_range = f"datediff(DATE '{anchor}', data_date) NOT {day_range_sql}"
    error_expr = (
        "raise_error(concat('the delivery does not cover ', CAST(data_date AS STRING)))"
    )
    valid_df = filter_valid_facts(tag_weeks(sales_df, anchor), "sku_id")
    checked_df = repartition_by_keys(
        valid_df, _MERGE_KEYS, sales_df.count()
    ).withColumn("goods_num", expr(f"IF({is_out_of_range}, {error_expr}, goods_num)"))
    weekly_df = daily_totals(checked_df, "sku_id", "goods_num", anchor)
    return weekly_df.selectExpr(
        "*", "true AS delivered", "CAST(NULL AS BIGINT) AS units"
    )


def _overwrite_covered_days(
    df: DataFrame, day_range_sql: str, batch_name: str
) -> DataFrame:
    """Use the batch's totals for days in its date range and keep existing totals for the rest.

    A SKU-week with no days left is kept as a tombstone: a row of nulls that supersedes the
    existing row.
    """
    include_day = f"delivered OR own_week * 7 + {{i}} NOT {day_range_sql}"
    merged_df = df.groupBy("sku_id", "own_week").agg(
        elementwise(
            f"sum(days[{{i}}]) FILTER (WHERE {include_day})", _DAY_OFFSETS
        ).alias("days"),
        F.sum("units").alias("units_before"),
    )
    first_non_null = f"coalesce({', '.join(f'days[{day}]' for day in _DAY_OFFSETS)})"
    units_expr = " + ".join(f"coalesce(days[{day}], 0)" for day in _DAY_OFFSETS)
    return merged_df.withColumns(
        {
            "units": expr(f"IF({first_non_null} IS NULL, NULL, {units_expr})"),
            "delivery": lit(batch_name),
        }
    )
