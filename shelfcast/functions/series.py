"""Arithmetic on short weekly series stored in array columns.

Lengths are known from the config, so most expressions are unrolled. This keeps them eligible for
codegen, unlike Spark's higher-order functions. However, Spark fuses consecutive steps into one
method, and the JVM does not JIT-compile methods larger than 8,000 bytes. `reweight_weeks` and
`divide_arrays` therefore use `transform`, which splits a feature chain into parts below that limit.
In both cases, a null array produces an array of nulls.
"""

from collections.abc import Iterable, Sequence
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql.functions import expr, transform


def array_of(elements: Iterable[str]) -> Column:
    """Build an array column from SQL expressions."""
    return expr(f"array({', '.join(elements)})")


def elementwise(template: str, indices: int | Iterable[int]) -> Column:
    """Build an array by substituting each index for `{i}` in `template`, e.g. 'a[{i}] - b[{i}]'."""
    indices = range(indices) if isinstance(indices, int) else indices
    return array_of(template.format(i=index) for index in indices)


def sum_sql(series: str, length: int, start: int | str = 0) -> str:
    """Return SQL that sums `length` elements from `start`, an integer or a column name."""
    return "(" + " + ".join(f"{series}[{start} + {lag}]" for lag in range(length)) + ")"


def prefix_sums(series: str, length: int) -> Column:
    """Return running totals, where element i is the sum of elements 0 to i."""
    return array_of(sum_sql(series, size) for size in range(1, length + 1))


def divide_arrays(numerators: str, denominators: str, length: int) -> Column:
    """Divide two arrays element-wise; a null operand or zero divisor gives a null element."""
    ratio = f"try_divide({numerators}[i], {denominators}[i])"
    return expr(f"transform(sequence(0, {length - 1}), i -> {ratio})")


def unscale(series: str, length: int, scale: int) -> Column:
    """Convert scaled integer values back to their original units."""
    return elementwise(f"{series}[{{i}}] / {scale}", length)


def reweight_weeks(
    series: str, weeks: range, factors: Sequence[float], scale: int
) -> Column:
    """Multiply the given weeks by their factors, returning integers in units of 1/`scale`."""
    multipliers = (int(Fraction(str(factor)) * scale) for factor in factors)
    lags = array_of(
        f"struct({week} AS week, {multiplier} AS multiplier)"
        for week, multiplier in zip(weeks, multipliers, strict=True)
    )
    return transform(lags, lambda lag: expr(series)[lag.week] * lag.multiplier)


def history_mean(series: str, length: int, scale: int = 1) -> Column:
    """Return the mean of the first `length` elements, including zeros."""
    return expr(f"{sum_sql(series, length)} / {length * scale}")


def history_median(series: str, length: int, scale: int = 1) -> Column:
    """Return the median of an array of `length` elements, or null if any element is null."""
    sorted_series = f"sort_array({series})"
    middle_sum = (
        f"{sorted_series}[{(length - 1) // 2}] + {sorted_series}[{length // 2}]"
    )
    # Nulls sort first, so only the first element needs a null check.
    return expr(f"({middle_sum}) / IF({sorted_series}[0] IS NULL, NULL, {2 * scale})")
