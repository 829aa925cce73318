"""Ridge regression on standardised features, used as an interpretable baseline."""

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg

from shelfcast.errors import InputError
from shelfcast.functions.aggregates import population_std
from shelfcast.sources.tables import small_table


def ridge_coefficients(
    labelled: DataFrame, feature_cols: Sequence[str], penalty: float = 0.1
) -> DataFrame:
    """Fit a ridge regression and return its intercept and coefficients.

    Minimises mean squared error plus `penalty` times the sum of squared coefficients. Null
    features are mean-imputed, and constant features get a coefficient of 0. `labelled` is scanned
    twice, for the scaling statistics and the normal equations, so it should be materialized.
    """
    columns = ["label", *feature_cols]
    stats = [array(*map(agg_fn, columns)) for agg_fn in (avg, population_std)]
    mean, std = (dict(zip(columns, values)) for values in labelled.agg(*stats).first())
    if mean["label"] is None:
        raise InputError("there are no rows to train on")
    terms = {"intercept": mean["label"], **dict.fromkeys(feature_cols, 0.0)}
    varying_cols = [c for c in feature_cols if std[c]]
    if varying_cols and std["label"]:
        scaled = labelled.selectExpr(
            "label",
            *(
                f"nvl(({c} - {mean[c]!r}D) / {std[c]!r}D, 0) AS {c}"
                for c in varying_cols
            ),
        )
        # MLlib divides its penalty by the label's standard deviation.
        estimator = LinearRegression(
            solver="normal", standardization=False, regParam=penalty * std["label"]
        )
        assembler = VectorAssembler(inputCols=varying_cols, outputCol="features")
        terms.update(
            zip(varying_cols, estimator.fit(assembler.transform(scaled)).coefficients)
        )
    return small_table(
        labelled.sparkSession, terms.items(), "term string, coefficient double"
    )
