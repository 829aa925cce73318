"""Calibration of the smoothing parameters that the forecast otherwise treats as constants.

Both loss functions are quadratic in a short per-SKU vector. Spark aggregates all SKUs into the
second moments of that vector, so the cost of evaluating a candidate is independent of data size.
"""

from collections.abc import Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, count, expr, lit, posexplode

from shelfcast.functions.kernels import best_noise_ratios
from shelfcast.functions.series import elementwise
from shelfcast.functions.smoothing import smooth_series
from shelfcast.operators.moments import second_moments
from shelfcast.plans.base import sales_base, target_series
from shelfcast.shop import Shop
from shelfcast.sources.scratch import materialize


def fit_decay_weights(shop: Shop) -> DataFrame:
    """Fit non-negative weights that sum to 1 and minimise the decay score's RMSE on the label."""
    config, frame = shop.config, shop.config.train
    # Because the weights sum to 1, the score's error is the weighted sum of the per-lag errors.
    lag_errors = elementwise(
        f"smoothed[{{i}}] - sales[{frame.label_week}]", config.lags
    )
    errors = (
        target_series(shop)
        .filter("sales IS NOT NULL")
        .withColumn(
            "smoothed", smooth_series("sales", config.series_weeks, frame.weeks)
        )
        .select(lag_errors.alias("lag_errors"))
        .transform(materialize, "errors")
    )
    n_skus, moments = second_moments(errors, "lag_errors", config.lags).first()
    default_weights = [
        weight / sum(frame.decay_weights) for weight in frame.decay_weights
    ]
    best_weights = simplex_minimum(np.array(moments)) if n_skus else default_weights

    def rmse(weights: Sequence[float]) -> Column:
        error = " + ".join(
            f"{weight!r}D * lag_errors[{lag}]" for lag, weight in enumerate(weights)
        )
        return expr(f"sqrt(avg(pow({error}, 2)))")

    metrics = errors.agg(
        count("*").alias("skus"),
        rmse(best_weights).alias("best_rmse"),
        rmse(default_weights).alias("default_rmse"),
    )
    return metrics.select(posexplode(lit(best_weights)).alias("lag", "weight"), "*")


def simplex_minimum(moments: np.ndarray) -> list[float]:
    """Return the weights w that minimise w'Mw subject to w >= 0 and sum(w) = 1.

    The minimum lies inside some face of the simplex and satisfies that face's linear KKT
    conditions. With few lags, enumerating every face is exact and takes milliseconds.
    """
    n_weights = len(moments)
    scaled = moments / (np.abs(moments).max() or 1.0)
    candidates = []
    for size in range(1, n_weights + 1):
        for face in map(list, combinations(range(n_weights), size)):
            kkt_matrix = np.ones((size + 1, size + 1))
            kkt_matrix[:size, :size], kkt_matrix[size, size] = (
                scaled[np.ix_(face, face)],
                0,
            )
            solution = np.linalg.lstsq(kkt_matrix, np.eye(size + 1)[size])[0][:size]
            if (solution >= 0).all():
                weights = np.zeros(n_weights)
                weights[face] = solution / solution.sum()
                candidates.append(weights)
    return min(candidates, key=lambda weights: weights @ scaled @ weights).tolist()


def fit_noise_ratios(
    shop: Shop, min_ratio: float = 0.01, max_ratio: float = 100.0
) -> DataFrame:
    """Fit the filter's bounded noise ratio per top-level category, minimising one-step error."""
    n_steps = shop.config.series_weeks - 1
    chronological_diffs = elementwise(
        "sales[{i}] - sales[{i} + 1]", reversed(range(n_steps))
    )
    changes = (
        sales_base(shop)
        .filter("goods_id IS NOT NULL AND sales IS NOT NULL")
        .withColumn("changes", chronological_diffs)
    )

    @arrow_udf("noise_ratio double, best_error double, default_error double")
    def search_noise_ratios(moments: pa.Array) -> pa.Array:
        return best_noise_ratios(moments, min_ratio, max_ratio)

    return (
        second_moments(changes, "changes", n_steps, by=["cat_level1_id"])
        .withColumn("fit", search_noise_ratios("moments"))
        .selectExpr(
            "cat_level1_id",
            "row_count AS skus",
            "fit.noise_ratio",
            f"sqrt(fit.best_error / (row_count * {n_steps})) AS best_rmse",
            f"sqrt(fit.default_error / (row_count * {n_steps})) AS default_rmse",
        )
    )
