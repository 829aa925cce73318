"""Row-level SKU features. All are projections and require no shuffle.

The `scaled_*` columns store reweighted units as fixed-point integers in steps of
1/`config.unit_scale`, so sums are exact in any order and ties are preserved. They are unscaled last.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, when

from shelfcast.config import ForecastConfig, Frame
from shelfcast.functions import series
from shelfcast.functions.dates import listing_age
from shelfcast.functions.smoothing import decay_score, smooth_series
from shelfcast.schemas import ACTIVITY_COUNTS

ACCUMULATED_ACTIVITY = {
    "cart_win": "cart_click",
    "favorites_win": "favorites_click",
    "uv_win": "sales_uv",
}


def smooth_sales(base: DataFrame, num_weeks: int) -> DataFrame:
    """Add `sales_smo`, the smoothed `sales` series of the given length."""
    return base.withColumn("sales_smo", smooth_series("sales", num_weeks))


def training_label(frame: Frame) -> Column:
    """Return the raw units sold in the frame's label week, or null if it has no label week."""
    units = "NULL" if frame.label_week is None else f"sales[{frame.label_week}]"
    return F.expr(f"CAST({units} AS DOUBLE)")


def history_frames(
    base: DataFrame, frames: Sequence[Frame], config: ForecastConfig
) -> DataFrame:
    """Return one row per base row and frame, with each series sliced to the frame's lags.

    Smoothing and the label use raw weekly values; only `sales` is reweighted. Activity and listing
    age are included if `base` has their source columns.
    """

    def select_by_frame(build_expr: Callable[[Frame], Column]) -> Column:
        expr = build_expr(frames[-1])
        for frame in frames[:-1]:
            expr = when(F.expr(f"frame = '{frame.name}'"), build_expr(frame)).otherwise(
                expr
            )
        return expr

    def select_lags(metric: str) -> Column:
        return select_by_frame(
            lambda frame: series.elementwise(f"{metric}[{{i}}]", frame.weeks)
        )

    length = config.series_weeks
    scale = config.unit_scale
    columns = {
        "first_week": select_by_frame(lambda frame: lit(frame.offset)),
        "label": select_by_frame(training_label),
        "sales_smo": select_by_frame(
            lambda frame: smooth_series("sales", length, frame.weeks)
        ),
        "decay_score": select_by_frame(
            lambda frame: decay_score("sales", length, frame)
        ),
        "scaled_sales": select_by_frame(
            lambda frame: series.reweight_weeks(
                "sales", frame.weeks, frame.week_factors, scale
            )
        ),
        **{
            metric: select_lags(metric)
            for metric in ACTIVITY_COUNTS
            if metric in base.columns
        },
    }
    if "open_date" in base.columns:
        columns["onsale"] = select_by_frame(
            lambda frame: listing_age("open_date", frame.as_of)
        )
    return (
        base.withColumn("frame", explode(lit([frame.name for frame in frames])))
        .withColumns(columns)
        .withColumn("sales", series.unscale("scaled_sales", config.lags, scale))
    )


def history_mean_median(history: DataFrame, config: ForecastConfig) -> DataFrame:
    """Add `mean_sale` and `median_sale` of the reweighted lags."""
    return history.withColumns(
        {
            "mean_sale": series.history_mean(
                "scaled_sales", config.lags, config.unit_scale
            ),
            "median_sale": series.history_median(
                "scaled_sales", config.lags, config.unit_scale
            ),
        }
    )


def recent_totals(history: DataFrame, config: ForecastConfig) -> DataFrame:
    """Add trailing totals over the last 1, 2, ... weeks of sales, carts, favourites and buyers."""
    totals = {
        name: series.prefix_sums(source, config.lags)
        for name, source in {
            "scaled_win": "scaled_sales",
            **ACCUMULATED_ACTIVITY,
        }.items()
        if source in history.columns
    }
    sales_win = series.unscale("scaled_win", config.lags, config.unit_scale)
    return history.withColumns(totals).withColumn("sales_win", sales_win)


def click_lags(df: DataFrame, config: ForecastConfig) -> DataFrame:
    """Add `click_win` and `sales_per_click`. Clicks are weekly values, not cumulative."""
    return df.withColumns(
        {
            "click_win": col("goods_click"),
            "sales_per_click": series.divide_arrays(
                "sales_win", "goods_click", config.lags
            ),
        }
    )
