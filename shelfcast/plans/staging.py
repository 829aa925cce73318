"""First phase of the pipeline: add a week index to the raw facts and stage them."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfcast.concurrency import map_concurrently
from shelfcast.config import DEFAULTS, ForecastConfig
from shelfcast.errors import InputError
from shelfcast.operators.catalog import target_activity, target_goods
from shelfcast.operators.facts import (
    date_error_counts,
    parse_prices,
    price_error_counts,
    tag_weeks,
)
from shelfcast.plans.checks import Counts, write_with_quality_counts
from shelfcast.schemas import STAGED_ACTIVITY, STAGED_SALES, Table
from shelfcast.shop import Shop
from shelfcast.sources.scratch import materialize
from shelfcast.sources.staged import read_staged, stage_table
from shelfcast.sources.storage import Location

TYPED_SALES = "typed_sales"

_PROGRESS = "_staging"


def prepare_sales(shop: Shop, output_dir: str) -> Counts:
    """Stage all sales rows, keeping prices as strings, and return the date quality counts."""
    return _write_staged_table(
        tag_weeks(shop.raw_sales, shop.config.anchor), STAGED_SALES, shop, output_dir
    )


def prepare_activity(shop: Shop, output_dir: str) -> Counts:
    """Stage activity for products with a target SKU and return the date quality counts."""
    # Materialize so Spark knows the size and can broadcast a small product list, which avoids
    # shuffling the activity rows.
    goods_df = materialize(
        target_goods(shop.targets, shop.relation).select("goods_id"), "goods"
    )
    return _write_staged_table(
        target_activity(shop.activity, goods_df), STAGED_ACTIVITY, shop, output_dir
    )


def prepare_facts(shop: Shop, output_dir: str) -> dict[str, Counts]:
    """Stage both fact tables concurrently and return the quality counts for each."""
    jobs = {STAGED_SALES.name: prepare_sales, STAGED_ACTIVITY.name: prepare_activity}
    # Track progress in a marker file: an interruption could leave two complete tables that come
    # from different runs.
    marker_path = Location(shop.spark, output_dir) / _PROGRESS
    marker_path.write_line("begun")
    counts = map_concurrently(
        shop.spark, lambda job: job(shop, output_dir), jobs.values()
    )
    marker_path.write_line("done")
    return dict(zip(jobs, counts))


def with_staged_facts(shop: Shop, staged_dir: str) -> Shop:
    """Return a shop backed by the staged facts. It never opens the raw fact tables."""
    marker_path = Location(shop.spark, staged_dir) / _PROGRESS
    if marker_path.exists() and marker_path.first_line() != "done":
        raise InputError(
            f"the last staging run in {staged_dir} did not finish; stage again"
        )
    sales_df, activity_df = map_concurrently(
        shop.spark,
        partial(_read_staged_facts, shop.spark, staged_dir),
        [STAGED_SALES, STAGED_ACTIVITY],
    )
    return shop.replacing(goods_sale=sales_df, goods_daily=activity_df)


def load_staged_sales(
    spark: SparkSession,
    staged_dir: str,
    output_dir: str,
    config: ForecastConfig = DEFAULTS,
) -> tuple[DataFrame, Counts]:
    """Load staged sales into Parquet with numeric prices.

    Returns the loaded sales and the price quality counts.
    """
    path = (Location(spark, output_dir) / TYPED_SALES).as_output()

    def write(df: DataFrame) -> None:
        parse_prices(tag_weeks(df, config.anchor)).write.mode("overwrite").parquet(path)

    staged_df = _read_staged_facts(spark, staged_dir, STAGED_SALES)
    count_exprs = {"rows": lit(1), **price_error_counts()}
    counts = write_with_quality_counts(
        TYPED_SALES, staged_df, count_exprs, config.inputs.strict, write
    )
    return spark.read.parquet(path), counts


def _read_staged_facts(spark: SparkSession, staged_dir: str, table: Table) -> DataFrame:
    """Read staged rows without `own_week`, which each reader derives from its own anchor date."""
    return read_staged(spark, staged_dir, table.without("own_week"))


def _write_staged_table(
    facts_df: DataFrame, table: Table, shop: Shop, output_dir: str
) -> Counts:
    def write(df: DataFrame) -> None:
        stage_table(df, output_dir, table, shop.config.staging_format)

    count_exprs = {"rows": lit(1), **date_error_counts()}
    return write_with_quality_counts(
        table.name, facts_df, count_exprs, shop.config.inputs.strict, write
    )
