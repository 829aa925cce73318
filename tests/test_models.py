"""Tests for the gradient-boosted tree models: holdout accuracy and data leakage."""

from dataclasses import replace
from datetime import date

import numpy as np
import pytest

from shelfcast import InputError, TreeSettings
from shelfcast.models import validation
from shelfcast.models.demand import fit_demand_model, labelled_rows
from shelfcast.models.training import repartition_for_training
from shelfcast.plans.features import model_inputs
from shelfcast.plans.forecasting import load_model
from shelfcast.queries import features, models
from shelfcast.queries.specification import prepend_shared_definitions
from shelfcast.sources.scratch import materialize
from tests.odd_shop import TABLES, TARGETS
from tests.support import (
    SMALL_MODEL_CONFIG,
    assert_same_rows,
    day,
    to_pandas,
    rank_correlation,
    run_sql,
    make_sale_row,
    make_weekly_sale_rows,
)


@pytest.fixture(scope="module")
def planted(spark):
    """Return synthetic data whose label is 5 * `level`, plus 50 where `sometimes` is null."""
    return spark.range(400).selectExpr(
        "STRING(id) AS sku_id",
        "CASE WHEN id < 130 THEN 'huge' WHEN id < 380 THEN STRING(id div 4) END AS goods_id",
        "id % 20 AS level",
        "IF(id % 3 = 0, NULL, -1e12 * (id % 2)) AS sometimes",
        "1D AS constant",
        "DOUBLE(5 * (id % 20) + IF(id % 3 = 0, 50, 0)) AS label",
    )


def test_model_learns_from_feature_values_and_nulls(planted):
    feature_cols = ["level", "sometimes", "constant"]
    model = fit_demand_model(
        planted.where("sku_id % 7 <> 0"), feature_cols, TreeSettings(trees=30)
    )
    held_out = to_pandas(model.predict(planted.where("sku_id % 7 = 0")))
    assert (
        held_out.prediction - held_out.label
    ).abs().mean() < 0.1 * held_out.label.std()
    assert model.importances["constant"] == 0
    assert sum(model.importances.values()) == pytest.approx(1)


def test_model_is_independent_of_input_partitioning(planted):
    prediction_dfs = [
        fit_demand_model(df, ["level", "sometimes"], SMALL_MODEL_CONFIG.model).predict(
            planted
        )
        for df in (planted.coalesce(1), planted.repartition(5))
    ]
    assert_same_rows(*prediction_dfs)


def test_model_without_splits_has_zero_feature_importance(planted):
    model = fit_demand_model(planted, ["constant"], SMALL_MODEL_CONFIG.model)
    assert [tuple(row) for row in model.feature_importances().collect()] == [
        (1, "constant", 0)
    ]


def test_training_without_labels_raises(spark, folder_of):
    with pytest.raises(InputError, match="no rows to train on"):
        models.predict_demand(spark, folder_of(forecast_targets=[("a",)]))


def test_stored_model_beats_mean_baseline_and_ranks_demand(spark, medium_dir, tmp_path):
    fit = to_pandas(
        models.fit_demand_model(spark, medium_dir, model_dir=str(tmp_path)), "sku_id"
    )
    assert (fit.fitted - fit.label).abs().mean() < 0.8 * (
        fit.label - fit.label.mean()
    ).abs().mean()
    scored = to_pandas(
        models.predict_demand(spark, medium_dir, model_dir=str(tmp_path)), "sku_id"
    )
    assert np.isfinite(scored.prediction).all()
    assert scored.decay_score.dropna().index.equals(fit.index)
    assert len(scored) > len(fit)
    assert rank_correlation(scored.decay_score, scored.prediction) > 0.5


def test_multi_partition_training_is_accurate_and_deterministic(
    spark, medium_dir, monkeypatch
):
    monkeypatch.setattr("shelfcast.models.training.MAX_ROWS_PER_TASK", 300)
    train_df = materialize(
        labelled_rows(features.model_features(spark, medium_dir)), "rows"
    )
    assert repartition_for_training(train_df, "sku_id").rdd.getNumPartitions() == 4
    feature_cols = model_inputs(SMALL_MODEL_CONFIG)
    settings = TreeSettings(trees=15)
    fitted_models = [
        fit_demand_model(df, feature_cols, settings)
        for df in (train_df, train_df.repartition(7))
    ]
    assert_same_rows(*(model.predict(train_df) for model in fitted_models))
    fit = to_pandas(fitted_models[0].predict(train_df))
    errors = fit.prediction - fit.label
    baseline_errors = fit.label - fit.label.mean()
    assert (errors**2).mean() < (baseline_errors**2).mean()
    assert errors.abs().mean() < 0.8 * baseline_errors.abs().mean()
    assert fit.groupby(feature_cols, dropna=False).prediction.nunique().max() == 1


def test_forecast_revision_aligns_runs_without_leaking_into_previous_run(
    spark, odd_dir, folder_of
):
    revision_df = models.forecast_revision(spark, odd_dir, SMALL_MODEL_CONFIG)
    latest_sales = [
        make_sale_row(sku, 0, 900, "9,999", days_earlier=6) for (sku,) in TARGETS
    ]
    modified_dir = folder_of(
        **TABLES | {"goods_sale": TABLES["goods_sale"] + latest_sales}
    )
    previous_cols = ["sku_id", "week_end", "model_previous", "rule_previous"]
    rerun_df = models.forecast_revision(spark, modified_dir, SMALL_MODEL_CONFIG)
    assert_same_rows(rerun_df.select(previous_cols), revision_df.select(previous_cols))

    weeks = to_pandas(revision_df, "sku_id", "week_end")
    example_weeks = weeks.loc["worked"]
    factors = np.array(SMALL_MODEL_CONFIG.horizon_factors)
    assert len(weeks) == 6 * len(TARGETS)
    assert list(example_weeks.index[[0, 5]]) == [date(2018, 4, 27), date(2018, 6, 1)]
    np.testing.assert_allclose(
        example_weeks.rule_current, [np.nan, *3.492114 * 0.9 * factors], rtol=1e-6
    )
    week1_forecast = example_weeks.model_previous.iloc[0]
    np.testing.assert_allclose(
        example_weeks.model_previous, [*week1_forecast * factors, np.nan]
    )
    np.testing.assert_allclose(
        weeks.model_change, weeks.model_current - weeks.model_previous
    )
    assert list(weeks.loc["nowhere else"].count()) == [5, 5, 4, 0, 0, 0]


def test_no_sale_risk_matches_base_rate_and_ranks_held_out_outcomes(spark, medium_dir):
    risks = to_pandas(models.no_sale_risk(spark, medium_dir), "sku_id")
    labels_sql = """SELECT sku_id, count(*) FILTER (own_week BETWEEN 0 AND 4 AND goods_num > 0) = 0
        FROM sales JOIN forecast_targets USING (sku_id) GROUP BY ALL HAVING max(own_week) >= 11"""
    labelled = risks.dropna()
    expected = run_sql(medium_dir, prepend_shared_definitions(labels_sql)).to_pydict()
    assert labelled.unsold.to_dict() == dict(zip(*expected.values()))
    assert len(risks) > len(labelled)
    assert risks.risk.between(0, 1).all()
    assert labelled.held_out.mean() == pytest.approx(0.25, abs=0.02)
    assert labelled.past_risk.mean() == pytest.approx(labelled.unsold.mean(), abs=0.05)
    outcomes = labelled.query("held_out").groupby("unsold")
    sold_risks, unsold_risks = (group.past_risk.values for _, group in outcomes)
    assert np.greater.outer(unsold_risks, sold_risks).mean() > 0.75


def test_feature_importances_list_all_features_in_order(spark, odd_dir):
    importances = to_pandas(
        models.feature_importances(spark, odd_dir, SMALL_MODEL_CONFIG), "position"
    )
    assert list(importances.feature) == model_inputs(SMALL_MODEL_CONFIG)
    assert importances.importance.min() >= 0
    assert importances.importance.sum() == pytest.approx(1)


def test_backtest_beats_mean_baseline_on_held_out_week(spark, medium_dir):
    backtest = to_pandas(models.model_backtest(spark, medium_dir), "sku_id")
    assert rank_correlation(backtest.prediction, backtest.actual) > 0.35
    mae = (backtest.prediction - backtest.actual).abs().mean()
    assert mae < (backtest.actual.mean() - backtest.actual).abs().mean()


def test_future_and_undated_rows_do_not_leak_into_backtest(spark, odd_dir, folder_of):
    extra_sales = [
        make_sale_row(sku, 6, 900, "9,999", "1", days_earlier=6) for (sku,) in TARGETS
    ]
    extra_sales += [(None, sku, 900, "9,999", "1") for (sku,) in TARGETS[::2]]
    extra_activity = [
        (-1, day(6), "coat", 9, 9, 9, 9, 2000),
        (-2, 0, "shirt", 9, 9, 9, 9, 1),
    ]
    modified_tables = TABLES | {
        "goods_sale": TABLES["goods_sale"] + extra_sales,
        "goods_daily": TABLES["goods_daily"] + extra_activity,
    }
    original_df = models.model_backtest(spark, odd_dir, SMALL_MODEL_CONFIG)
    assert_same_rows(
        models.model_backtest(spark, folder_of(**modified_tables), SMALL_MODEL_CONFIG),
        original_df,
    )
    assert original_df.where("sku_id = 'worked'").first()[1:3] == (5, 4)


def test_each_horizon_trains_on_skus_sold_by_its_cutoff_week(spark, folder_of):
    first_sale_weeks = {f"since {week}": week for week in range(5, 14)}
    folder = folder_of(
        goods_sale=[
            row
            for sku, week in first_sale_weeks.items()
            for row in make_weekly_sale_rows(sku, [4] * (week + 1))
        ],
        forecast_targets=[(sku,) for sku in [*first_sale_weeks, "never sold"]],
    )
    result_df = models.direct_horizon_forecast(spark, folder, SMALL_MODEL_CONFIG)
    forecast = to_pandas(result_df, "sku_id", "horizon")
    assert len(forecast) == 50
    assert list(forecast.training_rows["never sold"]) == [7, 6, 5, 4, 3]
    assert list(forecast.week_end["never sold"][[1, 5]]) == [
        date(2018, 5, 4),
        date(2018, 6, 1),
    ]
    np.testing.assert_allclose(forecast.forecast, 4)


def test_forecast_correlates_with_decay_score_at_every_horizon(spark, medium_dir):
    forecast = to_pandas(
        models.direct_horizon_forecast(spark, medium_dir), "horizon", "sku_id"
    )
    scores = to_pandas(
        features.decay_score(spark, medium_dir), "frame", "sku_id"
    ).decay_score
    for horizon in range(1, 6):
        assert rank_correlation(forecast.forecast[horizon], scores["score"]) > 0.4


def test_folds_are_grouped_by_product_and_balanced_despite_skew(planted):
    assignments = to_pandas(validation.with_folds(planted))
    fold_sizes = assignments.fold.value_counts()
    assert sorted(fold_sizes.index) == [0, 1, 2]
    assert fold_sizes.max() - fold_sizes.min() <= 8
    assert assignments.groupby("goods_id").fold.nunique().max() == 1
    assert assignments[assignments.goods_id.isna()].fold.nunique() > 1
    with pytest.raises(InputError, match="too few products"):
        validation.with_folds(planted.where("goods_id = 'huge'"))


def test_grid_search_metrics_match_separately_fitted_models(planted):
    feature_cols = ["level", "sometimes"]
    scores_df, _ = validation.grid_search(
        planted, feature_cols, TreeSettings(), (1, 3), (2, 4)
    )
    grid = to_pandas(scores_df, "depth", "trees")
    for depth, trees in [(1, 2), (3, 4)]:
        settings = TreeSettings(depth=depth, trees=trees)
        predictions = to_pandas(
            validation.out_of_fold_predictions(
                planted, {"value": feature_cols}, settings
            )
        )
        errors = predictions.value - predictions.label
        expected = [
            400,
            predictions.label.std(ddof=0),
            np.sqrt((errors**2).mean()),
            errors.abs().mean(),
        ]
        assert list(grid.loc[depth, trees])[:4] == pytest.approx(expected)
    assert list(grid.index[grid.best]) == [grid.rmse.idxmin()]


def test_grid_search_breaks_ties_by_smallest_model(planted):
    constant_label_df = planted.withColumn("label", planted.constant)
    scores_df, _ = validation.grid_search(
        constant_label_df, ["level"], TreeSettings(), (3, 2), (2, 1)
    )
    assert [(row.depth, row.trees) for row in scores_df.where("best").collect()] == [
        (2, 1)
    ]


def test_grid_search_scores_all_labelled_rows_and_stores_best_model(
    spark, odd_dir, tmp_path
):
    grid = to_pandas(
        models.model_grid_search(spark, odd_dir, SMALL_MODEL_CONFIG, str(tmp_path))
    )
    labelled_count = (
        features.model_features(spark, odd_dir).where("label IS NOT NULL").count()
    )
    assert list(grid.scored_rows) == [labelled_count] * 6
    assert (grid.mae <= grid.rmse).all()
    assert load_model(str(tmp_path)).trees.getNumTrees == grid.trees[grid.best].item()


def test_out_of_fold_predictions_do_not_leak_labels(planted):
    folds_df = validation.with_folds(planted)
    perturbed_df = folds_df.withColumn(
        "label", folds_df.label + 1000 * (folds_df.fold == 0).cast("int")
    )
    expected_df, actual_df = (
        validation.out_of_fold_predictions(
            df, {"value": ["level"]}, SMALL_MODEL_CONFIG.model
        )
        .where("fold = 0")
        .drop("label")
        for df in (planted, perturbed_df)
    )
    assert_same_rows(expected_df, actual_df)


def test_both_feature_sets_rank_unseen_products(spark, medium_dir):
    config = replace(SMALL_MODEL_CONFIG, model=TreeSettings(trees=20))
    predictions = to_pandas(
        models.activity_feature_gain(spark, medium_dir, config), "sku_id"
    )
    assert rank_correlation(predictions.basic_prediction, predictions.label) > 0.35
    assert rank_correlation(predictions.activity_prediction, predictions.label) > 0.35
    assert not predictions.basic_prediction.equals(predictions.activity_prediction)
