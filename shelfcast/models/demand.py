"""The demand model: a single gradient-boosted tree regressor for all SKUs."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from shelfcast.config import TreeSettings
from shelfcast.errors import InputError
from shelfcast.models.training import repartition_for_training
from shelfcast.sources.storage import Location
from shelfcast.sources.tables import small_table

_ENCODING = "inputs.json"
_MLLIB_FOLDERS = ("data", "metadata", "treesMetadata")


@dataclass(frozen=True)
class InputEncoding:
    """Encoding of input columns as a feature vector, shared by training and scoring.

    missing: sentinel for nulls, which MLlib rejects. It is lower than any real value, so a tree
        split can isolate it.
    steps_per_doubling: resolution of the log-scale quantization of magnitudes above 1. MLlib bins
        by quantile, which puts the best sellers in one bin, unless a feature has few enough
        distinct values to try every split.
    """

    columns: list[str]
    steps_per_doubling: int
    missing: float = -1e18

    def with_features(self, df: DataFrame) -> DataFrame:
        steps = self.steps_per_doubling
        quantized = f"signum(x) * pow(2, rint({steps} * log2(abs(x))) / {steps})"
        encoded = f"IF(abs(x) > 1, {quantized}, coalesce(x, {self.missing!r}D))"
        values = expr(f"transform(array({', '.join(self.columns)}), x -> {encoded})")
        return df.withColumn("features", array_to_vector(values))


@dataclass(frozen=True)
class DemandModel:
    """A fitted GBT model with its feature names, order and encoding."""

    encoding: InputEncoding
    trees: GBTRegressionModel

    @classmethod
    def load(cls, path: str) -> DemandModel:
        model_dir = Location(SparkSession.active(), path)
        if not (model_dir / _ENCODING).exists():
            raise InputError(f"{path} holds no completely written model")
        encoding = InputEncoding(**json.loads((model_dir / _ENCODING).first_line()))
        return cls(encoding, GBTRegressionModel.load(path))

    def save(self, path: str) -> None:
        """Overwrite the model at `path`, writing the encoding last as a completion marker."""
        model_dir = Location(SparkSession.active(), path)
        self.trees.write().overwrite().save(
            model_dir.as_output(_ENCODING, *_MLLIB_FOLDERS)
        )
        (model_dir / _ENCODING).write_line(json.dumps(asdict(self.encoding)))

    @property
    def inputs(self) -> list[str]:
        return self.encoding.columns

    @property
    def importances(self) -> dict[str, float]:
        """Each feature's share of the total squared error reduction across all splits."""
        return dict(zip(self.inputs, self.trees.featureImportances.toArray().tolist()))

    def feature_importances(self) -> DataFrame:
        """Return the feature importances as a DataFrame, in feature order."""
        rows = [
            (pos, *entry) for pos, entry in enumerate(self.importances.items(), start=1)
        ]
        return small_table(
            SparkSession.active(),
            rows,
            "position int, feature string, importance double",
        )

    def predict(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add a prediction for every row, including rows with null features."""
        scored = self.trees.transform(self.encoding.with_features(df))
        return scored.selectExpr(*df.columns, f"tree_sum AS {output_col}")

    def error_by_tree_count(self, df: DataFrame, loss: str) -> list[float]:
        """Return the mean 'squared' or 'absolute' error on `label` per boosting iteration."""
        return list(
            self.trees.evaluateEachIteration(self.encoding.with_features(df), loss)
        )


def labelled_rows(features: DataFrame) -> DataFrame:
    """Return the rows with a non-null label, for use in training."""
    return features.filter("label IS NOT NULL")


def fit_demand_model(
    labelled: DataFrame, feature_cols: Sequence[str], settings: TreeSettings
) -> DemandModel:
    """Fit a GBT regressor to `label` with squared loss. `labelled` should be materialized."""
    encoding = InputEncoding(list(feature_cols), settings.steps_per_doubling)
    estimator = GBTRegressor(
        predictionCol="tree_sum",
        lossType="squared",
        maxIter=settings.trees,
        maxDepth=settings.depth,
        maxBins=settings.bins,
        # MLlib fits each tree after the first to the loss gradient, which is twice the residual.
        stepSize=settings.learning_rate / 2,
        seed=settings.seed,
    )
    df = repartition_for_training(
        labelled.selectExpr("sku_id", "label", *feature_cols), "sku_id"
    )
    return DemandModel(encoding, estimator.fit(encoding.with_features(df)))
