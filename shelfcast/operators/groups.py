"""Features that compare a SKU with the other SKUs of its product, category or brand.

Group sizes can be heavily skewed, so no window function runs over a group's rows. Statistics are
aggregated with a map-side combine and joined back. This scans the input more than once, so it
should be backed by a materialized table.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from shelfcast.config import ForecastConfig
from shelfcast.functions.aggregates import alias_columns
from shelfcast.functions.series import elementwise, divide_arrays, unscale
from shelfcast.operators.joins import lookup
from shelfcast.operators.ranks import with_average_rank
from shelfcast.operators.reshape import explode_arrays

LEVEL_KEYS = {
    "goods": "goods_id",
    "cat1": "cat_level1_id",
    "path": "cat_path",
    "brand": "brand_id",
}


def group_totals(
    df: DataFrame, levels: Sequence[str], config: ForecastConfig
) -> DataFrame:
    """Add `<level>_sales_win`, the trailing sales summed by frame and level key.

    Null sales count as 0, and a null key yields nulls. `<level>_skus` counts rows with non-null
    sales. The product level also sums `click_win`, if present, as `goods_click_win`.
    """
    joined_df = df
    for level in levels:
        keys, aliases = ["frame", LEVEL_KEYS[level]], _sum_names(level, df)
        aggs = [
            _sum_aggregates(config)[metric].alias(name)
            for metric, name in aliases.items()
        ]
        joined_df = lookup(joined_df, df.groupBy(*keys).agg(*aggs), keys)
    return unscale_totals(joined_df, levels, config)


def totals_by_sku(
    df: DataFrame, levels: Sequence[str], config: ForecastConfig
) -> DataFrame:
    """Return scaled group totals per `sku_id` for one frame; convert them with `unscale_totals`.

    All levels share one aggregation and one lookup, whose left side holds only IDs. Wide rows then
    need a single join, whereas `group_totals` would shuffle them once per level.
    """
    keys = ", ".join(f"'{level}', STRING({LEVEL_KEYS[level]})" for level in levels)
    stacked_df = df.selectExpr("*", f"stack({len(levels)}, {keys}) AS (level, key)")
    totals = stacked_df.groupBy("level", "key").agg(
        *alias_columns(_sum_aggregates(config))
    )
    columns = (
        expr(f"first({metric}, true) FILTER (WHERE level = '{level}') AS {name}")
        for level in levels
        for metric, name in _sum_names(level, df).items()
    )
    joined_df = lookup(
        stacked_df.select("sku_id", "level", "key"), totals, ["level", "key"]
    )
    return joined_df.repartition("sku_id").groupBy("sku_id").agg(*columns)


def unscale_totals(
    totals: DataFrame, levels: Sequence[str], config: ForecastConfig
) -> DataFrame:
    """Add `<level>_sales_win` from the scaled totals. A missing total becomes an array of nulls."""
    columns = {
        f"{level}_sales_win": unscale(
            f"scaled_{level}_win", config.lags, config.unit_scale
        )
        for level in levels
    }
    if "goods_click_win" in totals.columns:
        columns["goods_click_win"] = elementwise("goods_click_win[{i}]", config.lags)
    return totals.withColumns(columns)


def group_shares(totals: DataFrame, config: ForecastConfig) -> DataFrame:
    """Add the row's share of each total from `group_totals`, or null where the total is 0."""
    ratio_cols = {
        **{
            f"{level}_share": ("scaled_win", f"scaled_{level}_win")
            for level in LEVEL_KEYS
        },
        "click_share": ("click_win", "goods_click_win"),
    }
    return totals.withColumns(
        {
            share_col: divide_arrays(numerator, denominator, config.lags)
            for share_col, (numerator, denominator) in ratio_cols.items()
            if denominator in totals.columns
        }
    )


def group_deviation(totals: DataFrame, level: str, config: ForecastConfig) -> DataFrame:
    """Add `<level>_mean` and `<level>_deviation`, which is exactly 0 for a row at the mean."""
    group_total = f"scaled_{level}_win[{{i}}]"
    sku_count = f"CAST({level}_skus AS DOUBLE)"
    divisor = f"{sku_count} * {config.unit_scale}"
    return totals.withColumns(
        {
            f"{level}_mean": elementwise(
                f"try_divide({group_total}, {divisor})", config.lags
            ),
            f"{level}_deviation": elementwise(
                f"try_divide(scaled_win[{{i}}] * {sku_count} - {group_total}, {divisor})",
                config.lags,
            ),
        }
    )


def group_rank(df: DataFrame, level: str, config: ForecastConfig) -> DataFrame:
    """Return `sales_win` and its `<level>_rank` within the group, per SKU, frame and window."""
    key = LEVEL_KEYS[level]
    window_sizes = range(1, config.lags + 1)
    long_df = explode_arrays(
        df, ["sku_id", "frame", key], ["scaled_win"], "win", window_sizes
    )
    return with_average_rank(long_df, ["frame", "win", key], "scaled_win").selectExpr(
        "sku_id",
        "frame",
        "win",
        key,
        f"scaled_win / {config.unit_scale} AS sales_win",
        f"rank AS {level}_rank",
    )


def ranks_by_sku(df: DataFrame, level: str, config: ForecastConfig) -> DataFrame:
    """Return the ranks from `group_rank` as one array per SKU, for a single frame."""
    rank_col = f"{level}_rank"
    ranks = elementwise(
        f"max({rank_col}) FILTER (WHERE win = {{i}})", range(1, config.lags + 1)
    )
    return group_rank(df, level, config).groupBy("sku_id").agg(ranks.alias(rank_col))


def _sum_aggregates(config: ForecastConfig) -> dict[str, Column]:
    return {
        "units": elementwise("coalesce(sum(scaled_win[{i}]), 0)", config.lags),
        "skus": expr("count(scaled_win[0])"),
        "clicks": elementwise("coalesce(sum(click_win[{i}]), 0)", config.lags),
    }


def _sum_names(level: str, df: DataFrame) -> dict[str, str]:
    aliases = {"units": f"scaled_{level}_win", "skus": f"{level}_skus"}
    if level == "goods" and "click_win" in df.columns:
        aliases["clicks"] = "goods_click_win"
    return aliases
