"""Feature tables, derived from the base table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfcast.config import ForecastConfig, Frame
from shelfcast.operators import frames as per_sku
from shelfcast.operators import groups
from shelfcast.operators.joins import join_reduced
from shelfcast.plans.base import PRICE_COLUMNS
from shelfcast.schemas import ACTIVITY_COUNTS
from shelfcast.sources.scratch import MaterialiseFn, materialize

# Demand model inputs: scalar features, and feature families with one value per window.
SCALAR_FEATURES = (
    "decay_score",
    "mean_sale",
    "median_sale",
    "goods_price",
    "discount",
    "onsale",
)
MODEL_FAMILIES = ("sales_win", "goods_share", "path_share")
ACTIVITY_FAMILIES = (
    "click_win",
    "cart_win",
    "favorites_win",
    "uv_win",
    "sales_per_click",
)

_IDENTITY_COLUMNS = (
    "sku_id",
    "goods_id",
    "brand_id",
    "goods_season",
    "cat_level1_id",
    "cat_path",
)
_FEATURES = (
    "sales",
    "sales_smo",
    *ACTIVITY_COUNTS,
    "decay_score",
    "mean_sale",
    "median_sale",
    "sales_win",
    *per_sku.ACCUMULATED_ACTIVITY,
    "click_win",
    "goods_click_win",
    "sales_per_click",
    *(f"{level}_sales_win" for level in groups.LEVEL_KEYS),
    *(f"{level}_share" for level in groups.LEVEL_KEYS),
    "click_share",
    "path_mean",
    "path_deviation",
    "path_rank",
)


def sales_windows(
    base_df: DataFrame, frames: Sequence[Frame], config: ForecastConfig
) -> DataFrame:
    """Return one row per base row and frame, with lag features and their running totals."""
    return per_sku.recent_totals(
        per_sku.history_frames(base_df, frames, config), config
    )


def feature_table(
    base_df: DataFrame, frame: Frame, config: ForecastConfig
) -> DataFrame:
    """Build all features for a frame, one array per family. `base_df` should be materialized."""

    def build_windows(df: DataFrame) -> DataFrame:
        return per_sku.click_lags(sales_windows(df, [frame], config), config)

    windows_df = build_windows(base_df)
    levels = list(groups.LEVEL_KEYS)
    # Join totals and ranks by SKU so base rows are shuffled once, before features widen them.
    joined_df = join_reduced(
        base_df, groups.totals_by_sku(windows_df, levels, config), "sku_id"
    )
    joined_df = join_reduced(
        joined_df, groups.ranks_by_sku(windows_df, "path", config), "sku_id"
    )
    totals_df = groups.unscale_totals(build_windows(joined_df), levels, config)
    deviation_df = groups.group_deviation(
        groups.group_shares(totals_df, config), "path", config
    )
    label_cols = [] if frame.label_week is None else ["label"]
    return per_sku.history_mean_median(deviation_df, config).select(
        *_IDENTITY_COLUMNS, *PRICE_COLUMNS, "onsale", *label_cols, *_FEATURES
    )


def model_inputs(config: ForecastConfig, with_activity: bool = False) -> list[str]:
    """Return the feature column names in the order the model expects."""
    return list(_input_sources(config, with_activity))


def model_features(
    base_df: DataFrame,
    frames: Sequence[Frame],
    config: ForecastConfig,
    carry: Sequence[str] = (),
    with_activity: bool = False,
) -> DataFrame:
    """Return one row per base row and frame, with the label and one column per model input.

    The `carry` columns are passed through and nulls are not imputed. `base_df` should be
    materialized.
    """
    windows_df = sales_windows(base_df, frames, config)
    df = groups.group_shares(
        groups.group_totals(windows_df, ["goods", "path"], config), config
    )
    if with_activity:
        df = per_sku.click_lags(df, config)
    input_exprs = (
        f"{expr} AS {name}"
        for name, expr in _input_sources(config, with_activity).items()
    )
    return per_sku.history_mean_median(df, config).selectExpr(
        "sku_id", "frame", "label", *carry, *input_exprs
    )


def materialize_features(
    base_df: DataFrame,
    frames: Sequence[Frame],
    config: ForecastConfig,
    with_activity: bool = False,
    store: MaterialiseFn = materialize,
) -> DataFrame:
    """Materialize `model_features` with product ID and season, for training and scoring."""
    features_df = model_features(
        base_df, frames, config, ["goods_id", "goods_season"], with_activity
    )
    return store(features_df, "features")


def _input_sources(config: ForecastConfig, with_activity: bool) -> dict[str, str]:
    source_exprs = {name: name for name in SCALAR_FEATURES}
    for families in (
        [MODEL_FAMILIES, ACTIVITY_FAMILIES] if with_activity else [MODEL_FAMILIES]
    ):
        for lag in range(config.lags):
            source_exprs |= {
                f"{family}_{lag + 1}": f"{family}[{lag}]" for family in families
            }
    return source_exprs
