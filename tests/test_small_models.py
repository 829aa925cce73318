"""Tests for ridge regression, calibration and clustering against brute-force NumPy references."""

import numpy as np
import pytest

from shelfcast import Shop
from shelfcast.config import DEFAULTS
from shelfcast.models.clusters import cluster_by_centres
from shelfcast.models.ridge import ridge_coefficients
from shelfcast.plans.base import sales_base
from shelfcast.plans.features import model_inputs
from shelfcast.queries import features, models
from tests.support import (
    to_pandas,
    least_squares_smoother,
    make_product_row,
    make_weekly_sale_rows,
)


@pytest.fixture(params=["odd_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def sold(spark, data_dir):
    return to_pandas(
        sales_base(Shop.open(spark, data_dir)).where("sales IS NOT NULL"), "sku_id"
    )


def write_series_tables(folder_of, series):
    skus = [f"sku {i}" for i in range(len(series))]
    return folder_of(
        goods_sale=[
            row
            for sku, weekly_units in zip(skus, series)
            for row in make_weekly_sale_rows(sku, weekly_units)
        ],
        goods_sku_relation=[(sku, "g") for sku in skus],
        goods_info=[make_product_row("g")],
        forecast_targets=[(sku,) for sku in skus],
    )


def test_ridge_solves_normal_equations(spark, data_dir):
    train = to_pandas(
        features.model_features(spark, data_dir).where("label IS NOT NULL")
    )
    inputs = train[model_inputs(DEFAULTS)]
    x = ((inputs - inputs.mean()) / inputs.std(ddof=0)).fillna(0).to_numpy()
    expected = np.linalg.solve(
        x.T @ x / len(x) + 0.1 * np.eye(30), x.T @ train.label / len(x)
    )
    coefficients = to_pandas(
        models.ridge_demand_model(spark, data_dir), "term"
    ).coefficient
    np.testing.assert_allclose(coefficients[inputs.columns], expected, atol=1e-8)
    assert coefficients["intercept"] == pytest.approx(train.label.mean())


def test_ridge_coefficients_are_zero_for_constant_features_or_labels(spark):
    df = spark.range(4).selectExpr(
        "id % 2 AS x", "0.1D AS flat", "DOUBLE(NULL) AS empty"
    )
    for label_expr, slope in [("2D * x", 1 / 1.1), ("1D", 0)]:
        coefficients_df = ridge_coefficients(
            df.selectExpr("*", f"{label_expr} AS label"), df.columns
        )
        expected = {"intercept": 1, "x": slope, "flat": 0, "empty": 0}
        assert dict(coefficients_df.collect()) == pytest.approx(expected)


def test_fitted_decay_weights_are_optimal(spark, data_dir, sold):
    fit = to_pandas(models.fit_decay_weights(spark, data_dir), "lag")
    lags = np.array([least_squares_smoother(series)[7:] for series in sold.sales])
    label = np.stack(sold.sales)[:, 0]

    def compute_rmse(weights):
        return np.sqrt(np.mean((lags @ weights - label) ** 2))

    weights = fit.weight.to_numpy()
    assert weights.min() >= 0
    assert weights.sum() == pytest.approx(1)
    # The problem is convex, so the fit is optimal if every nonzero weight has the minimum gradient.
    gradient = lags.T @ (lags @ weights - label) / len(label)
    np.testing.assert_allclose(gradient[weights > 0], gradient.min(), atol=1e-6)
    default_rmse = compute_rmse(np.array(DEFAULTS.train.decay_weights) / 41)
    assert list(fit.loc[0])[1:] == pytest.approx(
        [len(sold), compute_rmse(weights), default_rmse]
    )


def filter_rmse(series, noise_ratio):
    level = series[:, 14].astype(float)
    gain = 1.0
    errors = []
    for week in range(13, -1, -1):
        errors.append(series[:, week] - level)
        gain = (gain + noise_ratio) / (gain + noise_ratio + 1)
        level = level + gain * errors[-1]
    return np.sqrt(np.mean(np.square(errors)))


def test_fitted_noise_ratio_minimizes_filter_rmse(spark, data_dir, sold):
    fits = to_pandas(
        models.fit_smoother_noise(spark, data_dir).fillna(-9), "cat_level1_id"
    )
    categories = (
        sold[sold.goods_id.notna()]
        .fillna({"cat_level1_id": -9})
        .groupby("cat_level1_id")
    )
    assert len(fits) == len(categories)
    for category, group in categories:
        fit, series = fits.loc[category], np.stack(group.sales)
        assert fit.skus == len(series)
        assert 0.01 <= fit.noise_ratio <= 100
        assert fit.best_rmse == pytest.approx(
            filter_rmse(series, fit.noise_ratio), rel=1e-9
        )
        assert fit.default_rmse == pytest.approx(filter_rmse(series, 1), rel=1e-9)
        grid_rmses = [
            filter_rmse(series, ratio) for ratio in np.geomspace(0.01, 100, 300)
        ]
        assert fit.best_rmse <= min(grid_rmses) * (1 + 1e-9)


def test_constant_sales_keep_default_parameters(spark, folder_of):
    folder = write_series_tables(folder_of, [[3] * 15])
    assert models.fit_smoother_noise(spark, folder).first()[1:] == (1, 1, 0, 0)
    assert models.fit_decay_weights(spark, folder).first()[2:] == (1, 0, 0)


def test_models_handle_empty_sales(spark, empty_dir):
    assert [
        row.skus for row in models.fit_decay_weights(spark, empty_dir).collect()
    ] == [0] * 8
    assert models.fit_smoother_noise(spark, empty_dir).isEmpty()
    assert models.sales_shape_clusters(spark, empty_dir).isEmpty()


def test_clusters_are_compact_and_report_distance_to_assigned_centroid(
    spark, data_dir, sold
):
    result = to_pandas(models.sales_shape_clusters(spark, data_dir), "sku_id")
    active_series = sold.sales[sold.sales.map(max) > 0]
    assert result.index.equals(active_series.index)
    smoothed = np.array(
        [least_squares_smoother(series.clip(min=0)) for series in active_series]
    )
    shapes = smoothed / smoothed.sum(axis=1, keepdims=True)
    clusters = result.cluster.to_numpy()
    assert set(clusters) == set(range(6))
    centroids = np.array(
        [shapes[clusters == cluster].mean(axis=0) for cluster in range(6)]
    )
    distances = ((shapes[:, None] - centroids) ** 2).sum(axis=2)
    np.testing.assert_allclose(
        result.distance, distances[range(len(shapes)), clusters], atol=1e-12
    )
    assert np.mean(distances.argmin(axis=1) == clusters) >= 0.95
    assert result.distance.sum() <= 0.6 * ((shapes - shapes.mean(axis=0)) ** 2).sum()


def test_identical_shapes_share_cluster_regardless_of_volume(spark, folder_of):
    folder = write_series_tables(folder_of, [[1, 2], [7, 14], [300, 600], [0, 0, 5]])
    result = to_pandas(models.sales_shape_clusters(spark, folder), "sku_id")
    assert list(result.cluster.value_counts()) == [3, 1]


def test_near_duplicate_shapes_leave_no_empty_clusters(spark, folder_of):
    series = [[10**power, 1] for power in (2, 4, 6, 8)] + [[1]] + [[0] * 14 + [1]] * 40
    result = to_pandas(
        models.sales_shape_clusters(spark, write_series_tables(folder_of, series))
    )
    assert set(result.cluster) == set(range(6))


def test_empty_cluster_is_reseeded_with_farthest_point(spark):
    shapes_df = spark.range(4).selectExpr(
        "STRING(id) AS sku_id", "array(pow(id, 3)) AS shape"
    )
    result = to_pandas(
        cluster_by_centres(shapes_df, [[0.0], [500.0], [900.0]]), "sku_id"
    )
    assert list(result.cluster) == [0, 0, 2, 1]
    assert list(result.distance) == [0.25, 0.25, 0, 0]
