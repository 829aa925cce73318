"""Queries for the catalog and the weekly history used as forecast inputs."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.config import DEFAULTS
from shelfcast.functions.dates import WEEKS_PER_YEAR
from shelfcast.operators import catalog, frames, full_history, listing, prices, weekly
from shelfcast.operators.reshape import arrays_to_columns
from shelfcast.plans.base import target_series
from shelfcast.shop import Shop


def sku_catalog(spark: SparkSession, data_dir: str, config=DEFAULTS) -> DataFrame:
    """Return every SKU of a known product, with its brand, season and category path."""
    return Shop.open(spark, data_dir, config).catalog


def target_goods(spark: SparkSession, data_dir: str, config=DEFAULTS) -> DataFrame:
    """Return the products that have target SKUs, with the number of target SKUs for each."""
    shop = Shop.open(spark, data_dir, config)
    return catalog.target_goods(shop.targets, shop.relation)


def weekly_sales(spark: SparkSession, data_dir: str, config=DEFAULTS) -> DataFrame:
    """Aggregate units and sales row counts by SKU and week over the full history."""
    return weekly.weekly_sales(Shop.open(spark, data_dir, config).sales)


def weekly_activity(spark: SparkSession, data_dir: str, config=DEFAULTS) -> DataFrame:
    """Aggregate clicks, carts, favourites and buyers by product and week over the full history."""
    return weekly.weekly_activity(Shop.open(spark, data_dir, config).activity)


def sales_pivot(spark: SparkSession, data_dir: str, config=DEFAULTS) -> DataFrame:
    """Pivot the latest year of unit sales to one row per SKU and one column per week."""
    return weekly.sales_pivot(
        Shop.open(spark, data_dir, config).sales, range(WEEKS_PER_YEAR)
    )


def activity_pivot(spark: SparkSession, data_dir: str, config=DEFAULTS) -> DataFrame:
    """Pivot recent activity to one row per product and measure, and one column per week."""
    activity_df = Shop.open(spark, data_dir, config).activity
    return weekly.activity_pivot(activity_df, range(config.series_weeks))


def mean_prices(spark: SparkSession, data_dir: str, config=DEFAULTS) -> DataFrame:
    """Return each SKU's mean list price, mean selling price and the resulting discount."""
    return prices.mean_prices(Shop.open(spark, data_dir, config).sales)


def listing_dates(spark: SparkSession, data_dir: str, config=DEFAULTS) -> DataFrame:
    """Return each product's listing date and its listing age for training and for scoring."""
    listing_df = listing.listing_dates(Shop.open(spark, data_dir, config).activity)
    return listing.with_listing_ages(listing_df, config)


def smooth_sales(spark: SparkSession, data_dir: str, config=DEFAULTS) -> DataFrame:
    """Return smoothed recent weekly units per target SKU, or nulls if it never sold."""
    num_weeks = config.series_weeks
    smoothed_df = frames.smooth_sales(
        target_series(Shop.open(spark, data_dir, config)), num_weeks
    )
    return arrays_to_columns(
        smoothed_df.select("sku_id", "sales_smo"), range(num_weeks)
    )


def smooth_full_history(
    spark: SparkSession, data_dir: str, config=DEFAULTS
) -> DataFrame:
    """Return each SKU's raw and smoothed units for every week since its first sale."""
    return full_history.smooth_full_history(weekly_sales(spark, data_dir, config))
