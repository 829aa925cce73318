"""Models trained on point-in-time snapshots to prevent label leakage."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, inline

from shelfcast.concurrency import map_concurrently
from shelfcast.functions.series import array_of
from shelfcast.models.demand import DemandModel, fit_demand_model, labelled_rows
from shelfcast.operators.horizons import weekly_forecast
from shelfcast.operators.joins import join_reduced
from shelfcast.operators.reshape import explode_arrays
from shelfcast.plans.base import base_snapshots
from shelfcast.plans.features import model_features, model_inputs, materialize_features
from shelfcast.plans.forecasting import score_targets, train_model
from shelfcast.shop import Shop
from shelfcast.sources.scratch import materialize


def model_backtest(shop: Shop) -> DataFrame:
    """Backtest as of one lead time ago, returning actuals, a naive baseline and predictions."""
    weeks_back = shop.config.lead_weeks
    past_config = shop.config.moved_to(shop.config.week_end(weeks_back))
    (base,) = base_snapshots(shop, [weeks_back])
    actuals = base.selectExpr("*", "latest_units AS actual", "sales[0] AS naive")
    sold_skus = actuals.filter("sales IS NOT NULL")
    features = materialize(
        model_features(sold_skus, past_config.frames, past_config, ["actual", "naive"]),
        "features",
    )
    model = fit_demand_model(
        labelled_rows(features), model_inputs(past_config), past_config.model
    )
    scoring_df = features.filter(col("frame") == past_config.score.name)
    return model.predict(scoring_df).select("sku_id", "actual", "naive", "prediction")


def forecast_revision(shop: Shop) -> DataFrame:
    """Compare current model and rule forecasts with last week's, per target and calendar week.

    Each run trains its own model on the data available at its anchor date. The two horizons
    overlap except for one week each.
    """
    config = shop.config
    runs = {"previous": config.moved_to(config.week_end(1)), "current": config}
    snapshots = dict(zip(runs, base_snapshots(shop, [1, None])))

    def build_forecasts(run: str) -> DataFrame:
        run_config = runs[run]
        features = materialize_features(snapshots[run], run_config.frames, run_config)
        model_forecast = score_targets(
            features, train_model(features, run_config), run_config
        )
        week_cols = run_config.horizon_columns
        aligned = array_of(
            [*week_cols, "NULL"] if run == "previous" else ["NULL", *week_cols]
        )
        model_forecast = model_forecast.withColumn(f"model_{run}", aligned)
        rule_forecast = weekly_forecast(model_forecast, "decay_score", run_config)
        return rule_forecast.select(
            "sku_id", f"model_{run}", aligned.alias(f"rule_{run}")
        )

    joined = join_reduced(
        *map_concurrently(shop.spark, build_forecasts, runs), "sku_id"
    )
    leads = range(config.lead_of(1) - 1, config.lead_of(config.horizons[-1]) + 1)
    templates = (
        "{0}_previous",
        "{0}_current",
        "{0}_current - {0}_previous AS {0}_change",
    )
    return explode_arrays(
        joined, ["sku_id"], joined.columns[1:], "lead", leads
    ).selectExpr(
        "sku_id",
        f"date_add(DATE '{config.anchor}', 7 * lead) AS week_end",
        *(
            template.format(method)
            for method in ("model", "rule")
            for template in templates
        ),
    )


def direct_horizon_forecast(shop: Shop) -> DataFrame:
    """Forecast each horizon with its own model, trained to predict week 0 at the same lead time."""
    config = shop.config
    leads = [config.lead_of(horizon) for horizon in config.horizons]
    current_base, *past_bases = base_snapshots(shop, [None, *leads])

    def fit_horizon_model(snapshot: tuple[int, DataFrame]) -> tuple[DemandModel, int]:
        lead, base = snapshot
        past_config = config.moved_to(config.week_end(lead))
        features = model_features(
            base, [past_config.score], past_config, carry=["latest_units"]
        )
        labelled = labelled_rows(
            features.withColumn("label", expr("DOUBLE(latest_units)"))
        )
        train_df = materialize(labelled, "training")
        return (
            fit_demand_model(train_df, model_inputs(config), config.model),
            train_df.count(),
        )

    fit_results = map_concurrently(
        shop.spark, fit_horizon_model, zip(leads, past_bases)
    )
    scoring_df = materialize(
        model_features(current_base, [config.score], config), "scoring"
    )
    horizon_structs = []
    for horizon, (lead, (model, training_rows)) in enumerate(
        zip(leads, fit_results), start=1
    ):
        scoring_df = model.predict(scoring_df, f"forecast_{horizon}")
        horizon_structs.append(f"""named_struct(
                'horizon', {horizon},
                'week_end', DATE '{config.week_end(-lead)}',
                'training_rows', {training_rows}L,
                'forecast', forecast_{horizon})""")
    return scoring_df.select("sku_id", inline(array_of(horizon_structs)))
