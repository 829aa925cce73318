"""K-means clustering of SKUs by the shape of their smoothed sales, independent of volume."""

import logging
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from shelfcast.functions.series import array_of, elementwise
from shelfcast.functions.smoothing import smoothed_shape
from shelfcast.models.training import repartition_for_training
from shelfcast.plans.base import target_series
from shelfcast.shop import Shop
from shelfcast.sources.scratch import materialize

log = logging.getLogger(__name__)

Centre = Sequence[float]

# Upper bound only: k-means stops as soon as its centres converge.
_MAX_ITERATIONS = 200
# Squared distances below this are floating-point noise.
_SHAPE_TOLERANCE = 1e-24


def sales_shape_clusters(shop: Shop, n_clusters: int = 6) -> DataFrame:
    """Assign each target with recent sales a k-means `cluster` and squared centroid `distance`."""
    n_weeks = shop.config.series_weeks
    shapes = (
        target_series(shop)
        .filter("array_max(sales) > 0")
        .withColumn("sales", elementwise("greatest(sales[{i}], 0)", n_weeks))
        .select("sku_id", smoothed_shape("sales", n_weeks).alias("shape"))
        .transform(materialize, "shapes")
    )
    return cluster_by_centres(
        shapes, _kmeans_centres(shapes, n_clusters, shop.config.model.seed)
    )


def cluster_by_centres(shapes: DataFrame, centres: Sequence[Centre]) -> DataFrame:
    """Assign each `shape` array to its nearest centre.

    No cluster is left empty if there are enough distinct shapes. `shapes` should be materialized.
    """
    if not centres:
        return shapes.selectExpr("sku_id", "0 AS cluster", "0D AS distance")
    assigned, means = _assign_and_update_centres(shapes, centres)
    # K-means can leave clusters empty. Reseed each with the shape farthest from its nearest centre.
    while len(means) < len(centres):
        reassigned = _assign_nearest_centre(shapes, list(means.values()))
        distance, farthest_shape = reassigned.agg(
            F.max(struct("distance", "shape"))
        ).first()[0]
        if distance < _SHAPE_TOLERANCE:
            break
        assigned, means = _assign_and_update_centres(
            shapes, [*means.values(), farthest_shape]
        )
    cases = " ".join(
        f"WHEN {cluster} THEN {_array_sql(mean)}" for cluster, mean in means.items()
    )
    return assigned.withColumn("mean", expr(f"CASE cluster {cases} END")).selectExpr(
        "sku_id", "cluster", f"{_distance_sql('mean', len(centres[0]))} AS distance"
    )


def _kmeans_centres(shapes: DataFrame, n_clusters: int, seed: int) -> list[Centre]:
    """Fit up to `n_clusters` centres, or return the distinct shapes if at most that many exist."""
    distinct_shapes = shapes.select("shape").distinct().head(n_clusters + 1)
    if len(distinct_shapes) <= n_clusters:
        return sorted(shape for (shape,) in distinct_shapes)
    train_df = repartition_for_training(shapes, "sku_id").select(
        array_to_vector("shape").alias("features")
    )
    # MLlib fails if initialization finds too few centres, and a single step may find only one.
    estimator = KMeans(
        k=n_clusters, initSteps=n_clusters, maxIter=_MAX_ITERATIONS, seed=seed
    )
    model = estimator.fit(train_df)
    if model.summary.numIter == _MAX_ITERATIONS:
        log.warning("k-means stopped at its limit of %d iterations", _MAX_ITERATIONS)
    return [centre.tolist() for centre in model.clusterCenters()]


def _assign_and_update_centres(
    shapes: DataFrame, centres: Sequence[Centre]
) -> tuple[DataFrame, dict[int, Centre]]:
    """Return the nearest-centre assignments and the mean shape of each non-empty cluster."""
    assigned = _assign_nearest_centre(shapes, centres)
    means = assigned.groupBy("cluster").agg(
        elementwise("avg(shape[{i}])", len(centres[0]))
    )
    return assigned, dict(sorted(means.collect()))


def _assign_nearest_centre(shapes: DataFrame, centres: Sequence[Centre]) -> DataFrame:
    distances = array_of(
        _distance_sql(_array_sql(centre), len(centre)) for centre in centres
    )
    return shapes.withColumn("distances", distances).selectExpr(
        "sku_id",
        "shape",
        "CAST(array_position(distances, array_min(distances)) - 1 AS INT) AS cluster",
        "array_min(distances) AS distance",
    )


def _array_sql(centre: Centre) -> str:
    return f"array({', '.join(f'{value!r}D' for value in centre)})"


def _distance_sql(centre_sql: str, n_dims: int) -> str:
    return " + ".join(f"pow(shape[{i}] - {centre_sql}[{i}], 2)" for i in range(n_dims))
