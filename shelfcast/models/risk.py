"""Probability that a target SKU has no sales in the forecast horizon, used to avoid ordering it."""

from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfcast.models.demand import InputEncoding
from shelfcast.models.training import repartition_for_training
from shelfcast.models.validation import with_folds
from shelfcast.operators.facts import dated_between
from shelfcast.operators.joins import join_reduced
from shelfcast.plans.base import base_snapshots
from shelfcast.plans.features import model_features, model_inputs
from shelfcast.shop import Shop
from shelfcast.sources.scratch import materialize

_FOLDS = 4


def no_sale_risk(shop: Shop) -> DataFrame:
    """Predict each target's no-sale `risk`, training on the latest fully observed forecast horizon.

    Targets with sales as of that earlier anchor date also get the observed outcome `unsold` and a
    `past_risk` scored from their features at that date. A quarter of their products are excluded
    from training and flagged as `held_out`.
    """
    config = shop.config
    weeks_back = config.lead_of(config.horizons[-1])
    past_config = config.moved_to(config.week_end(weeks_back))
    current_base, past_base = base_snapshots(shop, [None, weeks_back])

    recent = dated_between(
        shop.sales, config.week_start(len(config.horizons) - 1), config.anchor
    )
    sold_skus = (
        recent.filter("goods_num > 0")
        .selectExpr("sku_id", "false AS unsold")
        .distinct()
    )
    features = model_features(
        past_base.filter("sales IS NOT NULL"),
        [past_config.score],
        past_config,
        ["goods_id"],
    )
    labelled = materialize(
        join_reduced(features, sold_skus, "sku_id", "left").fillna(True), "labelled"
    )
    labelled = with_folds(labelled, _FOLDS).withColumns(
        {"held_out": col("fold") == _FOLDS - 1, "label": col("unsold").cast("double")}
    )

    # Regression trees on a binary label estimate its probability, even if only one class occurs.
    estimator = RandomForestRegressor(
        numTrees=60, maxDepth=7, minInstancesPerNode=5, seed=config.model.seed
    )
    encoding = InputEncoding(model_inputs(config), config.model.steps_per_doubling)
    train_df = repartition_for_training(labelled.filter("NOT held_out"), "sku_id")
    model = estimator.fit(encoding.with_features(train_df))

    def predict(df: DataFrame, *columns: str) -> DataFrame:
        return model.transform(encoding.with_features(df)).selectExpr(
            "sku_id", *columns
        )

    past_risks = predict(labelled, "unsold", "held_out", "prediction AS past_risk")
    risks = predict(
        model_features(current_base, [config.score], config), "prediction AS risk"
    )
    return join_reduced(risks, past_risks, "sku_id", "left").select(
        *past_risks.columns, "risk"
    )
