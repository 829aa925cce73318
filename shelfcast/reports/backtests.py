"""Backtests of the forecast and its fixed factors over the past year.

The facts are aggregated once into a weekly array per SKU. Each forecast origin is a slice of that
array, so backtesting many origins needs no extra scan or self-join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, coalesce, col, count, element_at, expr, lit

from shelfcast.config import ForecastConfig
from shelfcast.functions.aggregates import alias_columns, total
from shelfcast.functions.dates import WEEKS_PER_YEAR
from shelfcast.functions.products import season_factor
from shelfcast.functions.series import elementwise, history_median, sum_sql
from shelfcast.operators.catalog import enrich_targets
from shelfcast.operators.facts import dated_between
from shelfcast.operators.horizons import rule_forecast
from shelfcast.operators.joins import join_reduced, lookup
from shelfcast.operators.ranks import weighted_percentiles
from shelfcast.operators.reshape import explode_arrays
from shelfcast.operators.weekly import weekly_series, whole_sales_series
from shelfcast.plans.base import sales_base, target_series
from shelfcast.shop import Shop
from shelfcast.sources.scratch import materialize

# The oldest week to backtest. With its fifteen weeks of history, it requires sixty weeks of data.
OLDEST_BACKTEST_WEEK = 45


def rolling_history_frames(
    shop: Shop, oldest_label: int = OLDEST_BACKTEST_WEEK
) -> DataFrame:
    """Build a training row per target and label week, for SKUs sold by the history window's end."""
    lags = shop.config.lags
    lead = shop.config.lead_weeks
    num_weeks = oldest_label + lead + lags
    sold_skus = sales_base(shop, num_weeks).filter(f"oldest_week >= {lead}")
    skus = materialize(
        sold_skus.select("sku_id", "goods_id", "sales", "oldest_week"), "series"
    )
    # A SKU has no units before its first sale, so all label weeks can share one product series.
    products = skus.groupBy("goods_id").agg(
        elementwise("sum(sales[{i}])", num_weeks).alias("goods")
    )
    label_weeks = f"sequence(0, least({oldest_label}, oldest_week - {lead}))"
    history_offset = f"label_week + {lead}"
    share = f"try_divide({sum_sql('history', lags)}, {sum_sql('goods', lags, history_offset)})"
    return (
        lookup(skus, products, ["goods_id"])
        .selectExpr("*", f"explode({label_weeks}) AS label_week")
        .withColumn("history", elementwise(f"sales[{history_offset} + {{i}}]", lags))
        .withColumn("median_sale", history_median("history", lags))
        .selectExpr(
            "sku_id",
            "label_week",
            "sales[label_week] AS label",
            *(
                f"{sum_sql('history', size)} AS sales_win_{size}"
                for size in _window_sizes(lags)
            ),
            "median_sale",
            f"{share} AS goods_share_{lags}",
        )
    )


def rule_forecast_backtest(
    shop: Shop, oldest_origin: int = OLDEST_BACKTEST_WEEK
) -> DataFrame:
    """Compute errors of the rule forecast and a naive last-week baseline per origin and horizon."""
    config = shop.config

    def build_horizon_array(template: str) -> Column:
        return elementwise(template, config.horizons)

    metrics = {
        "rmse": build_horizon_array("sqrt(avg(pow(week{i} - actual{i}, 2)))"),
        "mae": build_horizon_array("avg(abs(week{i} - actual{i}))"),
        "bias": build_horizon_array("avg(week{i} - actual{i})"),
        "naive_rmse": build_horizon_array(
            "sqrt(avg(pow(sales[origin_week] - actual{i}, 2)))"
        ),
    }
    per_origin = (
        _build_backtest_forecasts(
            sales_base(shop, oldest_origin + config.series_weeks), oldest_origin, config
        )
        .groupBy("origin_week")
        .agg(count("*").alias("skus"), *alias_columns(metrics))
    )
    grid = shop.spark.range(
        _latest_origin_week(config), oldest_origin + 1, numPartitions=1
    ).selectExpr(
        "CAST(id AS INT) AS origin_week",
        f"explode(sequence(1, {config.horizons[-1]})) AS horizon",
    )
    return grid.join(per_origin, "origin_week", "left").selectExpr(
        "origin_week",
        "horizon",
        "coalesce(skus, 0) AS skus",
        *(f"{name}[horizon - 1] AS {name}" for name in metrics),
    )


def forecast_intervals(
    shop: Shop, low: int = 10, high: int = 90, min_cases: int = 50
) -> DataFrame:
    """Compute empirical prediction intervals per sold target and horizon.

    The forecast is backtested from every week with a full series of history. Forecasts are bucketed
    into log-scale bands, two per doubling, and a band with fewer than `min_cases` rows is pooled
    with one that has enough. Actuals are normalised by max(forecast, 1), so a pool also applies to
    forecasts larger than any seen before. `cases` is 0 only if history is too short to backtest.
    """
    config = shop.config
    series = whole_sales_series(shop.sales, padding=config.series_weeks)
    sold_skus = enrich_targets(shop.targets, shop.relation, shop.info, series).filter(
        "sales IS NOT NULL"
    )
    skus = materialize(
        sold_skus.select("sku_id", "goods_season", "sales", "oldest_week"), "series"
    )
    oldest_origin = (
        (skus.agg(F.max("oldest_week")).first()[0] or 0) - config.series_weeks + 1
    )

    def explode_with_bands(df: DataFrame, **templates: str) -> DataFrame:
        arrays = {
            name: elementwise(template, config.horizons)
            for name, template in templates.items()
        }
        exploded = explode_arrays(
            df.withColumns(arrays), ["sku_id"], list(arrays), "horizon", config.horizons
        )
        band = "INT(rint(2 * log2(1 + greatest(forecast, 0)))) AS band"
        return exploded.selectExpr("*", band, "greatest(forecast, 1) AS scale")

    backtest = explode_with_bands(
        _build_backtest_forecasts(skus, oldest_origin, config),
        forecast="week{i}",
        actual="actual{i}",
    )
    pool = _select_pooled_band(backtest, config.horizons, min_cases)
    ratios = backtest.withColumns(
        {"pool": pool, "ratio": expr("(actual / scale)::DECIMAL(22, 3)")}
    )
    percentiles = {"low_units": low, "median_units": 50, "high_units": high}
    ratio_percentiles = (
        weighted_percentiles(
            ratios, ["horizon", "pool"], "ratio", "1", list(percentiles.values())
        )
        .groupBy("horizon", "pool")
        .agg(
            F.max("total_weight").alias("cases"),
            *(
                expr(f"max(ratio) FILTER (WHERE pct = {percentile}) AS {name}")
                for name, percentile in percentiles.items()
            ),
        )
    )
    current_forecast = explode_with_bands(
        rule_forecast(skus, config), forecast="week{i}"
    ).withColumn("pool", pool)
    return lookup(current_forecast, ratio_percentiles, ["horizon", "pool"]).selectExpr(
        *("sku_id", "horizon", "forecast", "coalesce(cases, 0) AS cases"),
        *(f"{name} * scale AS {name}" for name in percentiles),
    )


def season_horizon_factors(shop: Shop) -> DataFrame:
    """Compare the fixed factor with the one observed a year earlier, per season and horizon."""
    config = shop.config
    history_weeks = [WEEKS_PER_YEAR + week for week in config.score.weeks]
    horizon_weeks = [
        history_weeks[0] - config.lead_of(horizon) for horizon in config.horizons
    ]
    per_sku = (
        dated_between(
            shop.sales,
            config.week_start(history_weeks[-1]),
            config.week_end(horizon_weeks[-1]),
        )
        .groupBy("sku_id")
        .agg(
            total("goods_num", "base_units", where=f"own_week >= {history_weeks[0]}"),
            weekly_series("goods_num", horizon_weeks).alias("units"),
        )
    )
    per_season = (
        join_reduced(per_sku, shop.catalog.select("sku_id", "goods_season"), "sku_id")
        .unionByName(shop.info.select("goods_season"), allowMissingColumns=True)
        .groupBy("goods_season")
        .agg(
            total("base_units"),
            elementwise("nvl(sum(units[{i}]), 0)", len(horizon_weeks)).alias("units"),
        )
        .withColumn("factor", lit([float(factor) for factor in config.horizon_factors]))
    )
    passthrough_cols = ["goods_season", "base_units"]
    return (
        explode_arrays(
            per_season,
            passthrough_cols,
            ["units", "factor"],
            "horizon",
            config.horizons,
        )
        .withColumn(
            "season_factor", season_factor("goods_season", config.season_factors)
        )
        .selectExpr(
            "goods_season",
            "horizon",
            "base_units",
            "units AS horizon_units",
            f"IF(base_units > 0, units / (base_units / {config.lags}), NULL) AS observed_factor",
            "season_factor * factor AS fixed_factor",
        )
    )


def training_week_factors(shop: Shop) -> DataFrame:
    """Compare each training lag's fixed factor with the one scaling it to the scoring-week mean.

    The fixed factors adjust for promotions and holidays, which shift to different weeks whenever
    the anchor date changes. Only targets that had sold by the oldest training week are included, so
    that new listings do not look like growth.
    """
    config, train = shop.config, shop.config.train
    scoring_units = sum_sql("sales", config.lags, config.score.offset)
    totals = (
        target_series(shop)
        .filter(f"oldest_week >= {train.weeks[-1]}")
        .agg(
            elementwise("nvl(sum(sales[{i}]), 0)", train.weeks).alias("units"),
            expr(f"sum({scoring_units}) / {config.lags} AS level"),
        )
        .withColumn(
            "fixed_factor", lit([float(factor) for factor in train.week_factors])
        )
    )
    per_week = explode_arrays(
        totals, ["level"], ["units", "fixed_factor"], "own_week", train.weeks
    )
    return per_week.selectExpr(
        f"own_week - {train.offset} AS lag",
        "own_week",
        "units",
        "IF(units > 0, level / units, NULL) AS observed_factor",
        "fixed_factor",
    )


def _select_pooled_band(backtest: DataFrame, horizons: range, min_cases: int) -> Column:
    """Select the largest band at or below the row's own with `min_cases` or more in its horizon.

    Falls back to the smallest band with enough cases, or to 0 if there is none.
    """
    eligible_bands = (
        backtest.groupBy("horizon", "band")
        .count()
        .filter(f"count >= {min_cases}")
        .collect()
    )
    bands_by_horizon = [
        sorted(row.band for row in eligible_bands if row.horizon == horizon) or [0]
        for horizon in horizons
    ]
    candidates = element_at(lit(bands_by_horizon), col("horizon"))
    return coalesce(
        array_max(F.filter(candidates, lambda band: band <= col("band"))), candidates[0]
    )


def _window_sizes(lags: int) -> list[int]:
    """Return the distinct window sizes: one week, half the frame and the full frame."""
    return sorted({1, (lags + 1) // 2, lags})


def _latest_origin_week(config: ForecastConfig) -> int:
    """Return the latest origin week that has actuals for every horizon."""
    return config.lead_of(config.horizons[-1])


def _build_backtest_forecasts(
    skus: DataFrame, oldest_origin: int, config: ForecastConfig
) -> DataFrame:
    """Return forecasts `week<h>` and units `actual<h>` per SKU and origin since its first sale."""
    latest_origin = _latest_origin_week(config)
    origins = skus.filter(
        f"least(oldest_week, {oldest_origin}) >= {latest_origin} AND sales IS NOT NULL"
    )
    origins = origins.selectExpr(
        "*",
        f"explode(sequence({latest_origin}, least(oldest_week, {oldest_origin}))) AS origin_week",
    )
    actuals = {
        f"actual{horizon}": expr(f"sales[origin_week - {config.lead_of(horizon)}]")
        for horizon in config.horizons
    }
    return rule_forecast(origins, config, origin="origin_week").withColumns(actuals)
