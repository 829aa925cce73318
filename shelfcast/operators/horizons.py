"""Expand a single weekly demand estimate into a multi-week forecast."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from shelfcast.config import ForecastConfig
from shelfcast.functions.products import season_factor
from shelfcast.functions.smoothing import decay_score


def season_adjust(df: DataFrame, demand_col: str, config: ForecastConfig) -> DataFrame:
    """Add `season_factor` from `goods_season`, and `seasonal_demand` (demand times the factor)."""
    factor = season_factor("goods_season", config.season_factors)
    return df.withColumns(
        {"season_factor": factor, "seasonal_demand": col(demand_col) * factor}
    )


def expand_horizons(
    df: DataFrame, demand_col: str, config: ForecastConfig
) -> DataFrame:
    """Add `week1`, `week2`, ... as fixed multiples of demand, without rounding or clipping."""
    horizons = zip(config.horizon_columns, config.horizon_factors)
    return df.withColumns(
        {
            week_col: expr(f"{demand_col} * {float(factor)!r}D")
            for week_col, factor in horizons
        }
    )


def weekly_forecast(
    df: DataFrame, demand_col: str, config: ForecastConfig
) -> DataFrame:
    """Adjust `demand_col` for the product's season and expand it over the forecast horizon."""
    return expand_horizons(
        season_adjust(df, demand_col, config), "seasonal_demand", config
    )


def with_decay_score(
    df: DataFrame, config: ForecastConfig, origin: int | str = 0
) -> DataFrame:
    """Add the scoring frame's `decay_score`, computed from `sales` as of week `origin`."""
    score = decay_score("sales", config.series_weeks, config.score, origin)
    return df.withColumn("decay_score", score)


def rule_forecast(
    df: DataFrame, config: ForecastConfig, origin: int | str = 0
) -> DataFrame:
    """Build a rule-based forecast that uses the decay score as weekly demand."""
    return weekly_forecast(with_decay_score(df, config, origin), "decay_score", config)
