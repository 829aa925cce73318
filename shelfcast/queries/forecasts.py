"""Forecasts that need no trained model, and their backtests over the past year."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.config import DEFAULTS
from shelfcast.plans.forecasting import export_rule_forecast, read_forecast
from shelfcast.reports import backtests, planning
from shelfcast.shop import Shop
from shelfcast.sources.scratch import create_scratch_folder


def rule_forecast(spark: SparkSession, data_dir: str, config=DEFAULTS) -> DataFrame:
    """Export the rule-based forecast to CSV and read it back.

    The forecast is the seasonally adjusted decay score, expanded over the forecast weeks.
    """
    path = export_rule_forecast(
        Shop.open(spark, data_dir, config), create_scratch_folder(spark, "export")
    )
    return read_forecast(spark, path, config)


def forecast_rollup(spark: SparkSession, data_dir: str, config=DEFAULTS) -> DataFrame:
    """Roll up rule forecast units and revenue by product, brand, top-level category and overall."""
    return planning.forecast_rollup(Shop.open(spark, data_dir, config))


def cold_start_forecast(
    spark: SparkSession, data_dir: str, config=DEFAULTS
) -> DataFrame:
    """Estimate weekly demand for never-sold targets from the closest related SKUs with sales."""
    return planning.cold_start_forecast(Shop.open(spark, data_dir, config))


def top_down_forecast(spark: SparkSession, data_dir: str, config=DEFAULTS) -> DataFrame:
    """Estimate weekly demand at product level, where it is more stable, and allocate it to SKUs."""
    return planning.top_down_forecast(Shop.open(spark, data_dir, config))


def rolling_history_frames(
    spark: SparkSession, data_dir: str, config=DEFAULTS
) -> DataFrame:
    """Build a year of training examples per target, pairing weekly units with prior history."""
    return backtests.rolling_history_frames(Shop.open(spark, data_dir, config))


def rule_forecast_backtest(
    spark: SparkSession, data_dir: str, config=DEFAULTS
) -> DataFrame:
    """Return the rule forecast's backtest error for each past origin week and horizon."""
    return backtests.rule_forecast_backtest(Shop.open(spark, data_dir, config))


def forecast_intervals(
    spark: SparkSession, data_dir: str, config=DEFAULTS
) -> DataFrame:
    """Return low, middle and high estimates per rule forecast week, for sizing safety stock."""
    return backtests.forecast_intervals(Shop.open(spark, data_dir, config))


def training_week_factors(
    spark: SparkSession, data_dir: str, config=DEFAULTS
) -> DataFrame:
    """Compare the fixed training week factors with those needed to match scoring week levels."""
    return backtests.training_week_factors(Shop.open(spark, data_dir, config))


def season_horizon_factors(
    spark: SparkSession, data_dir: str, config=DEFAULTS
) -> DataFrame:
    """Compare the fixed season and horizon factors with estimates from last year's sales."""
    return backtests.season_horizon_factors(Shop.open(spark, data_dir, config))
