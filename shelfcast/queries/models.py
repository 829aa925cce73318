"""Queries that fit, apply and validate models. Training runs eagerly when a query is called."""

import logging

from pyspark.sql import DataFrame, SparkSession

from shelfcast.config import DEFAULTS
from shelfcast.models import (
    calibration,
    clusters,
    demand,
    ridge,
    risk,
    temporal,
    validation,
)
from shelfcast.plans.base import base_table, model_base
from shelfcast.plans.features import model_inputs, materialize_features
from shelfcast.plans.forecasting import (
    load_model,
    score_targets,
    store_model,
    train_model,
)
from shelfcast.shop import Shop
from shelfcast.sources.scratch import materialize, create_scratch_folder

log = logging.getLogger(__name__)


def fit_demand_model(
    spark: SparkSession, data_dir: str, config=DEFAULTS, model_dir: str | None = None
) -> DataFrame:
    """Train and save the demand model, then return the saved model's in-sample predictions.

    The label week leaks into the smoothed sales and mean prices, so the fit does not indicate
    forecast accuracy. Use `model_backtest` to measure that.
    """
    train_df = _build_training_data(Shop.open(spark, data_dir, config))
    saved_model = load_model(
        _save_model(spark, train_model(train_df, config), model_dir)
    )
    return saved_model.predict(train_df, "fitted").select("sku_id", "label", "fitted")


def feature_importances(
    spark: SparkSession, data_dir: str, config=DEFAULTS
) -> DataFrame:
    """Train the demand model and return its feature importances."""
    train_df = _build_training_data(Shop.open(spark, data_dir, config))
    return train_model(train_df, config).feature_importances()


def predict_demand(
    spark: SparkSession, data_dir: str, config=DEFAULTS, model_dir: str | None = None
) -> DataFrame:
    """Predict weekly units per target SKU, before seasonal adjustment.

    Uses the model in `model_dir` if given; otherwise trains and saves a new model first.
    """
    frames = [config.score] if model_dir else config.frames
    features_df = materialize_features(
        model_base(Shop.open(spark, data_dir, config)), frames, config
    )
    model = load_model(
        model_dir or _save_model(spark, train_model(features_df, config), None)
    )
    return score_targets(features_df, model, config).select(
        "sku_id", "decay_score", "prediction"
    )


def model_backtest(spark: SparkSession, data_dir: str, config=DEFAULTS) -> DataFrame:
    """Backtest the model by predicting week 0 from only the data available before that week."""
    return temporal.model_backtest(Shop.open(spark, data_dir, config))


def direct_horizon_forecast(
    spark: SparkSession, data_dir: str, config=DEFAULTS
) -> DataFrame:
    """Forecast with one model per horizon week instead of fixed multiples of one prediction."""
    return temporal.direct_horizon_forecast(Shop.open(spark, data_dir, config))


def forecast_revision(spark: SparkSession, data_dir: str, config=DEFAULTS) -> DataFrame:
    """Return week-over-week changes in the model and rule forecasts, to guide replanning."""
    return temporal.forecast_revision(Shop.open(spark, data_dir, config))


def no_sale_risk(spark: SparkSession, data_dir: str, config=DEFAULTS) -> DataFrame:
    """Estimate each target's probability of no sales over the horizon, with holdout evaluation."""
    return risk.no_sale_risk(Shop.open(spark, data_dir, config))


def model_grid_search(
    spark: SparkSession, data_dir: str, config=DEFAULTS, model_dir: str | None = None
) -> DataFrame:
    """Return cross-validation errors by tree depth and tree count, and save the best model."""
    train_df = _build_training_data(Shop.open(spark, data_dir, config))
    scores_df, best_model = validation.grid_search(
        train_df, model_inputs(config), config.model
    )
    _save_model(spark, best_model, model_dir)
    return scores_df


def activity_feature_gain(
    spark: SparkSession, data_dir: str, config=DEFAULTS
) -> DataFrame:
    """Return out-of-fold predictions with and without activity features, to measure their gain."""
    train_df = _build_training_data(
        Shop.open(spark, data_dir, config), with_activity=True
    )
    feature_sets = {
        "basic_prediction": model_inputs(config),
        "activity_prediction": model_inputs(config, with_activity=True),
    }
    return validation.out_of_fold_predictions(train_df, feature_sets, config.model)


def ridge_demand_model(
    spark: SparkSession, data_dir: str, config=DEFAULTS
) -> DataFrame:
    """Fit a ridge baseline and return coefficients in units per feature standard deviation."""
    train_df = _build_training_data(Shop.open(spark, data_dir, config))
    return ridge.ridge_coefficients(train_df, model_inputs(config))


def fit_decay_weights(spark: SparkSession, data_dir: str, config=DEFAULTS) -> DataFrame:
    """Fit the decay weights and compare their error with that of the configured weights."""
    return calibration.fit_decay_weights(Shop.open(spark, data_dir, config))


def fit_smoother_noise(
    spark: SparkSession, data_dir: str, config=DEFAULTS
) -> DataFrame:
    """Fit the noise ratio that controls the sales filter's responsiveness, per top-level category."""
    return calibration.fit_noise_ratios(Shop.open(spark, data_dir, config))


def sales_shape_clusters(
    spark: SparkSession, data_dir: str, config=DEFAULTS
) -> DataFrame:
    """Assign target SKUs to six clusters by recent sales pattern, such as rising or declining."""
    return clusters.sales_shape_clusters(Shop.open(spark, data_dir, config))


def _build_training_data(shop: Shop, with_activity: bool = False) -> DataFrame:
    config = shop.config
    base_df = (
        materialize(base_table(shop), "base") if with_activity else model_base(shop)
    )
    return demand.labelled_rows(
        materialize_features(base_df, [config.train], config, with_activity)
    )


def _save_model(
    spark: SparkSession, model: demand.DemandModel, model_dir: str | None
) -> str:
    model_dir = model_dir or create_scratch_folder(spark, "model")
    store_model(model, model_dir)
    log.info("model stored in %s", model_dir)
    return model_dir
