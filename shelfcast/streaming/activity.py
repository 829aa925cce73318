"""Streaming jobs over raw activity rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import StreamingQuery

from shelfcast.functions.aggregates import total
from shelfcast.functions.dates import listing_date
from shelfcast.operators.catalog import target_activity, target_goods
from shelfcast.operators.facts import filter_valid_facts, tag_weeks
from shelfcast.operators.joins import join_reduced
from shelfcast.operators.listing import first_row_aggregates
from shelfcast.operators.partitions import repartition_by_keys
from shelfcast.operators.weekly import weekly_activity
from shelfcast.schemas import ACTIVITY_COUNTS
from shelfcast.shop import Shop
from shelfcast.sources.scratch import materialize
from shelfcast.sources.upsert import ensure_table_metadata
from shelfcast.streaming.feeds import upsert_stream


def keep_target_activity(
    activity: DataFrame, shop: Shop, table_dir: str, every: str | None = None
) -> list[StreamingQuery]:
    """Maintain weekly activity totals for products that have a target SKU."""
    ensure_table_metadata(
        shop.spark, table_dir, f"activity in weeks back from {shop.config.anchor}"
    )
    goods = materialize(target_goods(shop.targets, shop.relation), "goods")

    def prepare(batch: DataFrame) -> DataFrame:
        return target_activity(weekly_activity(batch), goods)

    def combine(df: DataFrame) -> DataFrame:
        return df.groupBy("goods_id", "own_week").agg(*map(total, ACTIVITY_COUNTS))

    tagged = tag_weeks(activity, shop.config.anchor)
    stream = tagged.select("goods_id", "data_date", "own_week", *ACTIVITY_COUNTS)
    return [
        upsert_stream(
            stream, table_dir, ["own_week", "goods_id"], combine, every, prepare
        )
    ]


def keep_listing_dates(
    activity: DataFrame, shop: Shop, table_dir: str, every: str | None = None
) -> list[StreamingQuery]:
    """Maintain each product's listing date, last active day and row count, in any arrival order."""
    ensure_table_metadata(shop.spark, table_dir, "listing dates")

    def combine(df: DataFrame) -> DataFrame:
        return df.groupBy("goods_id").agg(
            *first_row_aggregates("open_date"),
            F.max("last_date").alias("last_date"),
            total("activity_rows"),
        )

    stream = tag_weeks(
        activity.filter("goods_id IS NOT NULL"), shop.config.anchor
    ).select(
        "goods_id",
        "row_seq",
        listing_date().alias("open_date"),
        col("data_date").alias("last_date"),
        lit(1).alias("activity_rows"),
    )
    return [upsert_stream(stream, table_dir, ["goods_id"], combine, every)]


def keep_sales_activity_match(
    sales: DataFrame,
    activity: DataFrame,
    shop: Shop,
    table_dir: str,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Maintain daily units, clicks and buyers per product; `status` shows which streams had data.

    The streams are unioned and aggregated rather than joined, which avoids join fan-out and
    buffering unmatched rows in state. Metrics stay null for a stream with no rows for that key.
    """
    anchor = shop.config.anchor
    date_cols = ["data_date", "own_week"]
    ensure_table_metadata(
        shop.spark, table_dir, f"product-days in weeks back from {anchor}"
    )
    keys = ["own_week", "goods_id", "data_date"]
    sku_mapping = shop.relation.filter("goods_id IS NOT NULL")
    sku_count = sku_mapping.count()
    sums = [F.sum(name).alias(name) for name in ("units", "goods_click", "sales_uv")]

    def prepare(batch: DataFrame) -> DataFrame:
        sales_count, row_count = batch.agg(count("sku_id"), count("*")).first()
        batch_sales = repartition_by_keys(
            batch.filter("sku_id IS NOT NULL"), ["sku_id", *date_cols], sales_count
        )
        sku_units = batch_sales.groupBy("sku_id", *date_cols).agg(total("units"))
        join_inputs = (
            repartition_by_keys(df, ["sku_id"], sales_count + sku_count)
            for df in (sku_units, sku_mapping)
        )
        mapped = join_reduced(*join_inputs, "sku_id")
        unioned = batch.filter("goods_id IS NOT NULL").unionByName(
            mapped, allowMissingColumns=True
        )
        return combine(repartition_by_keys(unioned, keys, row_count))

    def combine(df: DataFrame) -> DataFrame:
        status = """CASE
            WHEN units IS NULL THEN 'activity_only'
            WHEN goods_click IS NULL THEN 'sales_only'
            ELSE 'both'
        END AS status"""
        return df.groupBy("goods_id", *date_cols).agg(*sums).selectExpr("*", status)

    valid_sales = filter_valid_facts(tag_weeks(sales, anchor), "sku_id").selectExpr(
        "sku_id", *date_cols, "nvl(goods_num, 0) AS units"
    )
    valid_activity = filter_valid_facts(
        tag_weeks(activity, anchor), "goods_id"
    ).selectExpr(
        "goods_id",
        *date_cols,
        "nvl(goods_click, 0) AS goods_click",
        "nvl(sales_uv, 0) AS sales_uv",
    )
    stream = valid_sales.unionByName(valid_activity, allowMissingColumns=True)
    return [upsert_stream(stream, table_dir, keys, combine, every, prepare)]
