"""Aggregate expressions with consistent null handling across reports."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column to its key, for use in `agg` or `select`."""
    return [column.alias(name) for name, column in columns.items()]


def total(value: str, name: str | None = None, where: str = "true") -> Column:
    """Sum `value` over the rows matching `where`, returning 0 if there are no non-null values."""
    return expr(f"coalesce(sum({value}) FILTER (WHERE {where}), 0) AS {name or value}")


def correlation(x: str, y: str) -> Column:
    """Return the Pearson correlation over non-null pairs, or null if either column is constant.

    Constant columns are detected by comparing min and max, because their merged partial moments
    can be slightly above zero.
    """
    pair_filter = f"FILTER (WHERE {x} IS NOT NULL AND {y} IS NOT NULL)"
    has_variance = " AND ".join(
        f"min({col}) {pair_filter} < max({col}) {pair_filter}" for col in (x, y)
    )
    denominator = f"sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x}))"
    return expr(
        f"IF({has_variance}, try_divide(regr_sxy({y}, {x}), {denominator}), NULL)"
    )


def population_std(value: str) -> Column:
    """Return the population standard deviation: exactly 0 if constant, null with no values."""
    return expr(f"IF(min({value}) = max({value}), 0D, stddev_pop({value}))")
