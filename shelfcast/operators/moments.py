"""Second moments, the sufficient statistics for a least-squares fit."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from shelfcast.functions.series import elementwise


def second_moments(
    df: DataFrame, vector_col: str, size: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return each group's `row_count` and `moments`, the summed outer products of `vector_col`.

    Each matrix row is summed as a separate group, which keeps the aggregation narrow enough for
    codegen. Without `by`, an empty input yields a row count of 0 and an empty matrix.
    """
    product_sums = elementwise(
        f"sum(CAST(element AS DOUBLE) * {vector_col}[{{i}}])", size
    )
    return (
        df.selectExpr(
            *by, vector_col, f"posexplode({vector_col}) AS (position, element)"
        )
        .groupBy(*by, "position")
        .agg(product_sums.alias("sums"), count("*").alias("row_count"))
        .groupBy(*by)
        .agg(
            expr("coalesce(max(row_count), 0) AS row_count"),
            expr("sort_array(collect_list(struct(position, sums))).sums AS moments"),
        )
    )
