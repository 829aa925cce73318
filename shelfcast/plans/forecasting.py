"""Forecast jobs. Each writes named subdirectories of an output directory, overwriting old output."""

import logging
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from shelfcast.config import ForecastConfig
from shelfcast.models.demand import DemandModel, fit_demand_model, labelled_rows
from shelfcast.operators.horizons import rule_forecast, weekly_forecast
from shelfcast.operators.reshape import arrays_to_columns
from shelfcast.plans.base import base_table, model_base, sales_base, sku_summary
from shelfcast.plans.checks import Counts, compute_quality_counts
from shelfcast.plans.features import model_inputs, materialize_features
from shelfcast.plans.staging import prepare_facts, with_staged_facts
from shelfcast.schemas import Table
from shelfcast.shop import Shop
from shelfcast.sources.csv_files import read_written_csv, write_csv
from shelfcast.sources.scratch import MaterialiseFn, materialize, temporary_tables

log = logging.getLogger(__name__)

BASE_TABLE = "base_table"
MODEL = "model"
IMPORTANCES = "feature_importances"
FORECAST = "forecast"
RULE_FORECAST = "rule_forecast"


@dataclass(frozen=True)
class ForecastRun:
    """The results of a forecast run.

    forecast: one row per target SKU, with its model inputs, `prediction`, `season_factor` and
        weekly forecasts.
    counts: row counts and data quality counts for each step.
    """

    forecast: DataFrame
    model: DemandModel
    counts: dict[str, Counts]


def demand_forecast(shop: Shop, output_dir: str) -> ForecastRun:
    """Run the full pipeline: stage the raw facts, then forecast from the staged files."""
    shop.open_all_tables()
    staging_counts = prepare_facts(shop, output_dir)
    run = forecast_from_staged(shop, output_dir, output_dir)
    return replace(run, counts=staging_counts | run.counts)


def forecast_from_staged(shop: Shop, staged_dir: str, output_dir: str) -> ForecastRun:
    """Write the base table, the model, its feature importances and the forecast.

    Reads only the staged facts and the shop's three reference tables and modifies none of them, so
    it can also resume a run that was interrupted after staging.
    """
    with temporary_tables(shop.spark) as materialize_temp:
        base_df, price_counts = store_base_table(
            with_staged_facts(shop, staged_dir), output_dir, materialize_temp
        )
        features_df = materialize_features(
            base_df, shop.config.frames, shop.config, store=materialize_temp
        )
        model = train_model(features_df, shop.config)
        forecast_df = materialize(
            score_targets(features_df, model, shop.config), "forecast"
        )
    store_model(model, output_dir)
    export_forecast(forecast_df, f"{output_dir}/{FORECAST}", shop.config)
    return ForecastRun(forecast_df, model, {BASE_TABLE: price_counts})


def forecast_with_stored_model(
    shop: Shop, model_dir: str, output_dir: str
) -> DataFrame:
    """Forecast from new data using the model previously saved in `model_dir`."""
    model = load_model(model_dir)
    features_df = materialize_features(
        model_base(shop), [shop.config.score], shop.config
    )
    forecast_df = score_targets(features_df, model, shop.config)
    export_forecast(forecast_df, f"{output_dir}/{FORECAST}", shop.config)
    return forecast_df


def export_rule_forecast(shop: Shop, output_dir: str) -> str:
    """Write the rule-based forecast, which needs no model, and return its path."""
    path = f"{output_dir}/{RULE_FORECAST}"
    export_forecast(rule_forecast(sales_base(shop), shop.config), path, shop.config)
    return path


def store_base_table(
    shop: Shop, output_dir: str, store: MaterialiseFn = materialize
) -> tuple[DataFrame, Counts]:
    """Write the base table with one column per series and week.

    Returns the base table and the price quality counts.
    """
    with temporary_tables(shop.spark) as materialize_temp:
        summary_df = materialize_temp(sku_summary(shop), "skus")
        count_exprs = {
            name: summary_df[name]
            for name in ("rows", "missing_prices", "unreadable_prices")
        }
        counts = compute_quality_counts(
            "sales", summary_df, count_exprs, shop.config.inputs.strict
        )
        base_df = store(base_table(shop, summary_df), "base")
    write_csv(
        arrays_to_columns(base_df, range(shop.config.series_weeks)),
        f"{output_dir}/{BASE_TABLE}",
    )
    return base_df, counts


def train_model(features_df: DataFrame, config: ForecastConfig) -> DemandModel:
    """Fit the demand model on the labelled rows of the materialized features."""
    return fit_demand_model(
        labelled_rows(features_df), model_inputs(config), config.model
    )


def store_model(model: DemandModel, output_dir: str) -> None:
    """Save the model and its feature importances under `output_dir`."""
    model.save(f"{output_dir}/{MODEL}")
    write_csv(model.feature_importances().coalesce(1), f"{output_dir}/{IMPORTANCES}")
    log.info("feature importances: %s", model.importances)


def load_model(output_dir: str) -> DemandModel:
    """Load a model saved by `store_model`."""
    return DemandModel.load(f"{output_dir}/{MODEL}")


def score_targets(
    features_df: DataFrame, model: DemandModel, config: ForecastConfig
) -> DataFrame:
    """Predict on the scoring frame, adjust for seasonality and expand to weekly forecasts."""
    scoring_df = features_df.filter(features_df["frame"] == config.score.name)
    return weekly_forecast(model.predict(scoring_df), "prediction", config)


def export_forecast(forecast_df: DataFrame, path: str, config: ForecastConfig) -> None:
    """Write `sku_id` and the weekly forecast columns as CSV with a header."""
    write_csv(forecast_df.select(*_forecast_table(config).columns), path)


def read_forecast(spark: SparkSession, path: str, config: ForecastConfig) -> DataFrame:
    """Read an exported forecast."""
    return read_written_csv(spark, path, _forecast_table(config))


def _forecast_table(config: ForecastConfig) -> Table:
    horizon_types = dict.fromkeys(config.horizon_columns, "double")
    return Table(FORECAST, {"sku_id": "string", **horizon_types}, key="sku_id")
