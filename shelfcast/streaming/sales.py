"""Streaming jobs over raw sales records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or
from pyspark.sql.streaming import StreamingQuery

from shelfcast.functions.aggregates import total
from shelfcast.functions.prices import mean_price, sum_money
from shelfcast.functions.series import elementwise
from shelfcast.operators.catalog import enrich_targets
from shelfcast.operators.facts import filter_valid_facts, parse_prices, tag_weeks
from shelfcast.operators.horizons import rule_forecast
from shelfcast.operators.partitions import repartition_by_keys
from shelfcast.operators.weekly import sales_series
from shelfcast.schemas import STAGED_SALES
from shelfcast.shop import Shop
from shelfcast.sources.upsert import UpsertTable, ensure_table_metadata
from shelfcast.streaming.feeds import append_stream, upsert_stream

ACCEPTED_TABLE = "sales"
QUARANTINE_TABLE = "quarantine"


def clean_sales(
    sales: DataFrame, shop: Shop, output_dir: str, every: str | None = None
) -> list[StreamingQuery]:
    """Append typed, week-tagged rows to `sales/`, or to `quarantine/` if SKU or date is null."""
    ensure_table_metadata(
        shop.spark, output_dir, f"sale rows in weeks back from {shop.config.anchor}"
    )
    status_expr = """CASE
        WHEN sku_id IS NULL THEN 'no_sku'
        WHEN data_date IS NULL THEN 'bad_date'
        ELSE 'accepted'
    END AS status"""
    staged_df = parse_prices(tag_weeks(sales, shop.config.anchor)).selectExpr(
        status_expr, "raw_date", *STAGED_SALES.columns
    )
    return [
        append_stream(
            staged_df.filter("status = 'accepted'"),
            f"{output_dir}/{ACCEPTED_TABLE}",
            every,
        ),
        append_stream(
            staged_df.filter("status <> 'accepted'"),
            f"{output_dir}/{QUARANTINE_TABLE}",
            every,
        ),
    ]


def keep_weekly_sales(
    sales: DataFrame, shop: Shop, table_dir: str, every: str | None = None
) -> list[StreamingQuery]:
    """Incrementally maintain the row count, units and mean selling price per SKU and week."""
    ensure_table_metadata(
        shop.spark, table_dir, f"sales in weeks back from {shop.config.anchor}"
    )
    keys = ["own_week", "sku_id"]

    def pre_aggregate(batch_df: DataFrame) -> DataFrame:
        return combine(repartition_by_keys(batch_df, keys, batch_df.count()))

    def combine(df: DataFrame) -> DataFrame:
        totals_df = df.groupBy("sku_id", "own_week").agg(
            *map(total, ("sale_rows", "units", "price_rows")),
            sum_money("price_total").alias("price_total"),
        )
        return totals_df.withColumn(
            "goods_price", mean_price("price_total", "price_rows")
        )

    updates_df = filter_valid_facts(
        parse_prices(tag_weeks(sales, shop.config.anchor)), "sku_id"
    ).selectExpr(
        "sku_id",
        "own_week",
        "1 AS sale_rows",
        "goods_num AS units",
        "INT(goods_price IS NOT NULL) AS price_rows",
        "goods_price AS price_total",
    )
    return [upsert_stream(updates_df, table_dir, keys, combine, every, pre_aggregate)]


def keep_rule_forecast(
    sales: DataFrame, shop: Shop, table_dir: str, every: str | None = None
) -> list[StreamingQuery]:
    """Incrementally maintain the rule-based forecast for each target SKU.

    Targets and seasons are fixed on the first run. Each stored row holds the SKU's weekly series,
    so new sales update its forecast without rereading the sales history.
    """
    config = shop.config
    weeks = shop.config.series_weeks
    ensure_table_metadata(
        shop.spark, table_dir, f"forecasts from the {weeks} weeks up to {config.anchor}"
    )

    def pre_aggregate(batch_df: DataFrame) -> DataFrame:
        return sales_series(batch_df, range(weeks)).select("sku_id", "sales")

    def combine(df: DataFrame) -> DataFrame:
        targets_df = (
            df.groupBy("sku_id")
            .agg(
                bool_or("is_target").alias("is_target"),
                F.max("goods_season").alias("goods_season"),
                elementwise("sum(sales[{i}])", weeks).alias("sales"),
            )
            .filter("is_target")
        )
        return rule_forecast(targets_df, config).select(
            *targets_df.columns, *config.horizon_columns
        )

    initial_targets_df = enrich_targets(
        shop.targets, shop.relation, shop.info
    ).selectExpr(
        "sku_id",
        "goods_season",
        "true AS is_target",
        "CAST(NULL AS ARRAY<BIGINT>) AS sales",
    )
    UpsertTable(shop.spark, table_dir, ["sku_id"]).upsert(
        "targets", initial_targets_df, combine
    )
    updates_df = tag_weeks(sales, config.anchor).select(
        "sku_id", "data_date", "own_week", "goods_num"
    )
    return [
        upsert_stream(updates_df, table_dir, ["sku_id"], combine, every, pre_aggregate)
    ]
