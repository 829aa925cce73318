"""Local-level Kalman smoother for fixed-length series, implemented as column arithmetic.

With all variances 1 and the first observation as prior mean, the Rauch-Tung-Striebel smoother
returns the s that minimises

    (s[0] - y[0])^2 + sum (s[w] - y[w])^2 + sum (s[w+1] - s[w])^2.

This is a tridiagonal system whose matrix depends only on the length, and whose inverse has a closed
form in Fibonacci numbers. Every smoothed value, and every weighted mean of them, is therefore a
fixed weighted mean of the raw weeks, which needs no iteration, Python UDF or shuffle.
"""

from collections.abc import Iterable, Sequence
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import expr

from shelfcast.config import Frame
from shelfcast.functions.series import array_of


@cache
def smoother_weights(length: int) -> tuple[tuple[int, ...], ...]:
    """Return integer weights indexed by [smoothed week][raw week]. All rows have the same sum."""
    fibonacci = [0, 1]
    while len(fibonacci) <= 2 * length:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])

    def compute_weight(smoothed_week: int, raw_week: int) -> int:
        newer, older = sorted((smoothed_week, raw_week))
        # The first observation counts twice, as it is also the prior mean.
        multiplier = 2 if raw_week == 0 else 1
        return (
            multiplier * fibonacci[2 * newer + 2] * fibonacci[2 * (length - older) - 1]
        )

    return tuple(
        tuple(compute_weight(row, col) for col in range(length))
        for row in range(length)
    )


def smooth_series(
    series: str, length: int, weeks: Iterable[int] | None = None
) -> Column:
    """Return the smoothed series, or only the given weeks. Any null input makes all values null."""
    weights = smoother_weights(length)
    selected_weights = weights if weeks is None else [weights[week] for week in weeks]
    return array_of(_weighted_mean_sql(series, row) for row in selected_weights)


def smooth_week_with_mask(series: str, mask: str, length: int, week: str) -> Column:
    """Smooth one week using only the weeks where `mask` is true; null if there are none."""
    weights = smoother_weights(length)
    columns = (
        ", ".join(f"{float(row[i])!r}D" for row in weights) for i in range(length)
    )
    masked_weights = [
        f"IF({mask}[{i}], array({column})[{week}], 0)"
        for i, column in enumerate(columns)
    ]
    weighted_sum = " + ".join(
        f"{weight} * {series}[{i}]" for i, weight in enumerate(masked_weights)
    )
    return expr(f"try_divide({weighted_sum}, {' + '.join(masked_weights)})")


def smoothed_shape(series: str, length: int) -> Column:
    """Normalise the smoothed series to sum to 1. Proportional series give identical doubles."""
    weights = smoother_weights(length)
    total = _weighted_sum_sql(series, [sum(column) for column in zip(*weights)])
    return array_of(
        f"try_divide({_weighted_sum_sql(series, row)}, {total})" for row in weights
    )


def decay_score(series: str, length: int, frame: Frame, start: int | str = 0) -> Column:
    """Smooth `length` weeks from `start` and return the frame's recency-weighted mean."""
    return expr(decay_score_sql(series, length, frame, start))


def decay_score_sql(
    series: str, length: int, frame: Frame, start: int | str = 0
) -> str:
    """Return `decay_score` as SQL, which allows `start` to be a SQL lambda variable."""
    weight_rows = [smoother_weights(length)[week] for week in frame.weeks]
    combined_weights = [
        sum(decay * weight for decay, weight in zip(frame.decay_weights, column))
        for column in zip(*weight_rows)
    ]
    return _weighted_mean_sql(series, combined_weights, start)


def _weighted_sum_sql(
    series: str, weights: Sequence[float], start: int | str = 0
) -> str:
    # Doubles represent integers exactly up to 2^53 and, unlike longs, do not overflow beyond that.
    terms = (
        f"{float(weight)!r}D * {series}[{start} + {i}]"
        for i, weight in enumerate(weights)
    )
    return f"({' + '.join(terms)})"


def _weighted_mean_sql(
    series: str, weights: Sequence[float], start: int | str = 0
) -> str:
    return f"{_weighted_sum_sql(series, weights, start)} / {float(sum(weights))!r}D"
