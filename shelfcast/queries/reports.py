"""Report queries for data quality, sales history and demand signals."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.config import DEFAULTS
from shelfcast.plans.base import model_base
from shelfcast.plans.features import model_features, model_inputs
from shelfcast.reports import (
    demand,
    distributions,
    quality,
    revenue,
    sales,
    signals,
    stock,
)
from shelfcast.shop import Shop


def input_quality_report(
    spark: SparkSession, data_dir: str, config=DEFAULTS
) -> DataFrame:
    """Count failed rows per input table and check. Recommended before every forecast run."""
    return quality.input_quality_report(Shop.open(spark, data_dir, config))


def target_coverage(spark: SparkSession, data_dir: str, config=DEFAULTS) -> DataFrame:
    """Flag the inputs available for each target, to diagnose null features and weak forecasts."""
    return quality.target_coverage(Shop.open(spark, data_dir, config))


def repeated_sale_days(
    spark: SparkSession, data_dir: str, config=DEFAULTS
) -> DataFrame:
    """Return SKU-days with multiple rows, with units before and after dropping exact duplicates."""
    return quality.repeated_sale_days(Shop.open(spark, data_dir, config))


def listing_date_conflicts(
    spark: SparkSession, data_dir: str, config=DEFAULTS
) -> DataFrame:
    """Return products whose listing age depends on the order of their activity rows."""
    return quality.listing_date_conflicts(Shop.open(spark, data_dir, config))


def daily_sales_trend(spark: SparkSession, data_dir: str, config=DEFAULTS) -> DataFrame:
    """Return daily units, revenue and distinct SKUs sold over the latest year."""
    return sales.daily_sales_trend(Shop.open(spark, data_dir, config))


def category_sales_rollup(
    spark: SparkSession, data_dir: str, config=DEFAULTS
) -> DataFrame:
    """Roll up weekly units and revenue to every category node and to the shop total."""
    return sales.category_sales_rollup(Shop.open(spark, data_dir, config))


def product_weekly_funnel(
    spark: SparkSession, data_dir: str, config=DEFAULTS
) -> DataFrame:
    """Return each product's weekly conversion funnel from clicks to carts, buyers and units."""
    return sales.product_weekly_funnel(Shop.open(spark, data_dir, config))


def top_skus_per_category(
    spark: SparkSession, data_dir: str, config=DEFAULTS
) -> DataFrame:
    """Return the top ten SKUs by recent units per category path, with their share of its units."""
    return sales.top_skus_per_category(Shop.open(spark, data_dir, config))


def listing_age_curve(spark: SparkSession, data_dir: str, config=DEFAULTS) -> DataFrame:
    """Return units by week since listing for each top-level category."""
    return sales.listing_age_curve(Shop.open(spark, data_dir, config))


def unsold_runs(spark: SparkSession, data_dir: str, config=DEFAULTS) -> DataFrame:
    """Find long gaps in each target's sales. Many clicks during a gap suggest a stockout."""
    return stock.unsold_runs(Shop.open(spark, data_dir, config))


def lost_sales_estimate(
    spark: SparkSession, data_dir: str, config=DEFAULTS
) -> DataFrame:
    """Estimate the units each target lost to likely stockouts, based on product clicks."""
    return stock.lost_sales_estimate(Shop.open(spark, data_dir, config))


def replenishment_backtest(
    spark: SparkSession, data_dir: str, config=DEFAULTS
) -> DataFrame:
    """Simulate unmet demand and inventory when each target is replenished by its decay score."""
    return stock.replenishment_backtest(Shop.open(spark, data_dir, config))


def abc_classes(spark: SparkSession, data_dir: str, config=DEFAULTS) -> DataFrame:
    """Classify SKUs as A, B or C by revenue share, to show which forecasts matter most."""
    return revenue.abc_classes(Shop.open(spark, data_dir, config))


def promotion_lift(spark: SparkSession, data_dir: str, config=DEFAULTS) -> DataFrame:
    """Infer each product's promotions from its prices and measure their sales lift."""
    return revenue.promotion_lift(Shop.open(spark, data_dir, config))


def demand_patterns(spark: SparkSession, data_dir: str, config=DEFAULTS) -> DataFrame:
    """Classify each target's demand pattern, such as smooth or lumpy, to gauge forecastability."""
    return demand.demand_patterns(Shop.open(spark, data_dir, config))


def demand_outliers(spark: SparkSession, data_dir: str, config=DEFAULTS) -> DataFrame:
    """Find recent outlier weeks, such as bulk orders, that distort a target's forecast."""
    return demand.demand_outliers(Shop.open(spark, data_dir, config))


def selling_skus(spark: SparkSession, data_dir: str, config=DEFAULTS) -> DataFrame:
    """Count distinct SKUs sold per top-level category, weekly and over a rolling eight weeks."""
    return distributions.selling_skus(Shop.open(spark, data_dir, config))


def price_quantiles(spark: SparkSession, data_dir: str, config=DEFAULTS) -> DataFrame:
    """Compute five percentiles of selling price and discount per top-level category."""
    return distributions.price_quantiles(Shop.open(spark, data_dir, config))


def category_percentile(
    spark: SparkSession, data_dir: str, config=DEFAULTS
) -> DataFrame:
    """Compute each SKU's percentile rank (0 to 1) by recent units in its top-level category."""
    return distributions.category_percentile(Shop.open(spark, data_dir, config))


def feature_profile(spark: SparkSession, data_dir: str, config=DEFAULTS) -> DataFrame:
    """Profile each model input in the training and scoring frames to reveal feature drift."""
    features = model_features(
        model_base(Shop.open(spark, data_dir, config)), config.frames, config
    )
    return signals.feature_profile(features, model_inputs(config))


def activity_lead_correlation(
    spark: SparkSession, data_dir: str, config=DEFAULTS
) -> DataFrame:
    """Correlate each activity metric with units sold, by lead time and top-level category."""
    return signals.activity_lead_correlation(Shop.open(spark, data_dir, config))


def price_elasticity(spark: SparkSession, data_dir: str, config=DEFAULTS) -> DataFrame:
    """Estimate the price elasticity of weekly SKU demand per top-level category."""
    return signals.price_elasticity(Shop.open(spark, data_dir, config))
