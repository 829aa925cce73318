"""Feature queries for target SKUs: individual families in long format, or full feature tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfcast.config import DEFAULTS, ForecastConfig
from shelfcast.operators import frames, groups
from shelfcast.operators.reshape import explode_arrays
from shelfcast.plans import features
from shelfcast.plans.base import (
    base_table,
    model_base,
    sales_base,
    series_base,
    target_series,
)
from shelfcast.schemas import ACTIVITY_COUNTS
from shelfcast.shop import Shop
from shelfcast.sources.scratch import materialize


def history_frames(spark: SparkSession, data_dir: str, config=DEFAULTS) -> DataFrame:
    """Return reweighted sales, smoothed sales and activity at each lag of both frames."""
    base_df = series_base(Shop.open(spark, data_dir, config))
    history_df = frames.history_frames(base_df, config.frames, config)
    series_cols = ["sales", "sales_smo", *ACTIVITY_COUNTS]
    id_cols = ["sku_id", "frame", "first_week"]
    lags_df = explode_arrays(
        history_df, id_cols, series_cols, "lag", range(config.lags)
    )
    return lags_df.selectExpr(
        "sku_id", "frame", "lag", "first_week + lag AS own_week", *series_cols
    )


def decay_score(spark: SparkSession, data_dir: str, config=DEFAULTS) -> DataFrame:
    """Return a recency-weighted score of smoothed unit sales per SKU and frame."""
    base_df = target_series(Shop.open(spark, data_dir, config))
    history_df = frames.history_frames(base_df, config.frames, config)
    return history_df.select("sku_id", "frame", "decay_score")


def history_mean_median(
    spark: SparkSession, data_dir: str, config=DEFAULTS
) -> DataFrame:
    """Return mean and median weekly sales per SKU and frame."""
    base_df = target_series(Shop.open(spark, data_dir, config))
    history_df = frames.history_mean_median(
        frames.history_frames(base_df, config.frames, config), config
    )
    return history_df.select("sku_id", "frame", "mean_sale", "median_sale")


def recent_totals(spark: SparkSession, data_dir: str, config=DEFAULTS) -> DataFrame:
    """Sum sales, carts, favourites and buyers over the latest `win` weeks of each frame."""
    activity_cols = list(frames.ACCUMULATED_ACTIVITY.values())
    base_df = series_base(Shop.open(spark, data_dir, config), activity_cols)
    windows_df = features.sales_windows(base_df, config.frames, config)
    return _unpivot_windows(
        windows_df, ["sales_win", *frames.ACCUMULATED_ACTIVITY], config
    )


def click_features(spark: SparkSession, data_dir: str, config=DEFAULTS) -> DataFrame:
    """Return weekly product clicks with each SKU's sales per click and click share."""
    base_df = series_base(Shop.open(spark, data_dir, config), ["goods_click"])
    windows_df = frames.click_lags(
        _build_sales_windows(base_df, ["goods_id", "goods_click"], config), config
    )
    shares_df = groups.group_shares(
        groups.group_totals(windows_df, ["goods"], config), config
    )
    families = ["click_win", "goods_click_win", "sales_per_click", "click_share"]
    return _unpivot_windows(shares_df, families, config)


def group_shares(spark: SparkSession, data_dir: str, config=DEFAULTS) -> DataFrame:
    """Return recent sales by product, top-level category, path and brand, with each SKU's share."""
    levels = groups.LEVEL_KEYS
    base_df = sales_base(Shop.open(spark, data_dir, config))
    windows_df = _build_sales_windows(base_df, list(levels.values()), config)
    shares_df = groups.group_shares(
        groups.group_totals(windows_df, list(levels), config), config
    )
    total_aliases = {f"{level}_sales_win": f"{level}_total" for level in levels}
    families = ["sales_win", *total_aliases, *(f"{level}_share" for level in levels)]
    return _unpivot_windows(shares_df, families, config).withColumnsRenamed(
        total_aliases
    )


def group_deviation(spark: SparkSession, data_dir: str, config=DEFAULTS) -> DataFrame:
    """Return the deviation of each SKU's recent sales from the mean of its category path."""
    windows_df = _build_sales_windows(
        sales_base(Shop.open(spark, data_dir, config)), ["cat_path"], config
    )
    totals_df = groups.group_totals(windows_df, ["path"], config)
    deviation_df = groups.group_deviation(totals_df, "path", config)
    return _unpivot_windows(
        deviation_df, ["sales_win", "path_mean", "path_deviation"], config, ["cat_path"]
    )


def group_rank(spark: SparkSession, data_dir: str, config=DEFAULTS) -> DataFrame:
    """Rank SKUs by ascending recent sales within each category path, averaging tied ranks."""
    windows_df = _build_sales_windows(
        sales_base(Shop.open(spark, data_dir, config)), ["cat_path"], config
    )
    return groups.group_rank(windows_df, "path", config)


def train_feature_table(
    spark: SparkSession, data_dir: str, config=DEFAULTS
) -> DataFrame:
    """Return all features and the label for the training frame, one row per target SKU."""
    base_df = materialize(base_table(Shop.open(spark, data_dir, config)), "base")
    return features.feature_table(base_df, config.train, config)


def score_feature_table(
    spark: SparkSession, data_dir: str, config=DEFAULTS
) -> DataFrame:
    """Return all features for the scoring frame, one row per target SKU."""
    base_df = materialize(base_table(Shop.open(spark, data_dir, config)), "base")
    return features.feature_table(base_df, config.score, config)


def model_features(spark: SparkSession, data_dir: str, config=DEFAULTS) -> DataFrame:
    """Return only the demand model's input features for both frames, with the training label."""
    base_df = model_base(Shop.open(spark, data_dir, config))
    return features.model_features(base_df, config.frames, config)


def _build_sales_windows(
    base_df: DataFrame, columns: Sequence[str], config: ForecastConfig
) -> DataFrame:
    materialized_df = materialize(base_df.select("sku_id", "sales", *columns), "base")
    return features.sales_windows(materialized_df, config.frames, config)


def _unpivot_windows(
    rows: DataFrame,
    families: Sequence[str],
    config: ForecastConfig,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    window_sizes = range(1, config.lags + 1)
    long_df = explode_arrays(
        rows, ["sku_id", "frame", *extra_cols], families, "win", window_sizes
    )
    return long_df.select("sku_id", "frame", "win", *extra_cols, *families)
