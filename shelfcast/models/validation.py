"""Cross-validation of the demand model, grouped by product."""

import math
from collections.abc import Sequence
from dataclasses import replace
from functools import reduce
from itertools import product
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelfcast.concurrency import map_concurrently
from shelfcast.config import TreeSettings
from shelfcast.errors import InputError
from shelfcast.functions.aggregates import population_std
from shelfcast.functions.series import array_of, elementwise
from shelfcast.models.demand import DemandModel, fit_demand_model
from shelfcast.sources.tables import small_table

FOLDS = 3
_BUCKETS = 1024
_GRID_SCHEMA = """
    depth int, trees int, scored_rows bigint, label_std double,
    rmse double, mae double, best boolean
"""


def with_folds(df: DataFrame, num_folds: int = FOLDS) -> DataFrame:
    """Assign a `fold` to each row by product. SKUs without a product are hashed individually.

    Products are hashed into a fixed number of buckets, which are assigned, largest first, to the
    smallest fold. This balances the folds even if there are few products or one is very large.
    """
    bucket = expr(
        f"pmod(xxhash64(goods_id IS NULL, coalesce(goods_id, sku_id)), {_BUCKETS})"
    )
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    if len(bucket_sizes) < num_folds:
        raise InputError(f"there are too few products for {num_folds} folds")
    bucket_to_fold = [0] * _BUCKETS
    fold_sizes = [0] * num_folds
    for bucket_id in sorted(bucket_sizes, key=lambda b: (-bucket_sizes[b], b)):
        bucket_to_fold[bucket_id] = fold_sizes.index(min(fold_sizes))
        fold_sizes[bucket_to_fold[bucket_id]] += bucket_sizes[bucket_id]
    return df.withColumn("fold", array_of(map(str, bucket_to_fold))[bucket])


def grid_search(
    labelled_df: DataFrame,
    feature_cols: Sequence[str],
    settings: TreeSettings,
    depths: Sequence[int] = (2, 3, 5),
    tree_counts: Sequence[int] = (),
) -> tuple[DataFrame, DemandModel]:
    """Return validation errors per depth and tree count, and the best model refitted on all rows.

    Boosting adds trees sequentially, so a smaller ensemble is a prefix of the largest one. One fit
    per depth and fold therefore scores all tree counts (default: half and all of `settings.trees`).
    """
    tree_counts = tree_counts or sorted({(settings.trees + 1) // 2, settings.trees})
    spark = labelled_df.sparkSession
    folds_df = with_folds(labelled_df)
    fold_sizes_expr = elementwise("count_if(fold = {i})", FOLDS)
    label_std, fold_sizes = folds_df.agg(
        population_std("label"), fold_sizes_expr
    ).first()

    def evaluate_trial(trial: tuple[int, int]) -> dict[str, list[float]]:
        depth, fold = trial
        trial_settings = replace(settings, depth=depth, trees=max(tree_counts))
        model = fit_demand_model(
            folds_df.filter(f"fold <> {fold}"), feature_cols, trial_settings
        )
        val_df = folds_df.filter(f"fold = {fold}")
        return {
            loss: model.error_by_tree_count(val_df, loss)
            for loss in ("squared", "absolute")
        }

    trials = list(product(depths, range(FOLDS)))
    errors = dict(zip(trials, map_concurrently(spark, evaluate_trial, trials)))

    def mean_loss(loss: str, depth: int, trees: int) -> float:
        return fmean(
            (errors[depth, fold][loss][trees - 1] for fold in range(FOLDS)), fold_sizes
        )

    def score(trees: int, depth: int) -> tuple[float, float]:
        return math.sqrt(mean_loss("squared", depth, trees)), mean_loss(
            "absolute", depth, trees
        )

    # This ordering breaks ties by fewer trees, then by lower depth.
    grid = list(product(sorted(tree_counts), sorted(depths)))
    best = min(grid, key=lambda params: score(*params)[0])
    scores = [
        (
            depth,
            trees,
            sum(fold_sizes),
            label_std,
            *score(trees, depth),
            (trees, depth) == best,
        )
        for trees, depth in grid
    ]
    model = fit_demand_model(
        labelled_df, feature_cols, replace(settings, trees=best[0], depth=best[1])
    )
    return small_table(spark, scores, _GRID_SCHEMA), model


def out_of_fold_predictions(
    labelled_df: DataFrame,
    feature_sets: dict[str, Sequence[str]],
    settings: TreeSettings,
) -> DataFrame:
    """Return one column of out-of-fold predictions for each named feature set."""
    folds_df = with_folds(labelled_df)

    def fit(trial: tuple[str, int]) -> DemandModel:
        name, fold = trial
        return fit_demand_model(
            folds_df.filter(f"fold <> {fold}"), feature_sets[name], settings
        )

    trials = list(product(feature_sets, range(FOLDS)))
    models = dict(zip(trials, map_concurrently(folds_df.sparkSession, fit, trials)))

    def predict_fold(fold: int) -> DataFrame:
        val_df = folds_df.filter(f"fold = {fold}")
        for name in feature_sets:
            val_df = models[name, fold].predict(val_df, name)
        return val_df.select("sku_id", "fold", "label", *feature_sets)

    return reduce(DataFrame.union, map(predict_fold, range(FOLDS)))
