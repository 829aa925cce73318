"""Vectorised Arrow kernels for the two Kalman recurrences that column expressions can't express."""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle these functions by value, so executors need NumPy and PyArrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_GRID_POINTS = 129
_REFINEMENTS = 4


def smooth_histories(weeks: pa.Array, units: pa.Array) -> pa.Array:
    """Zero-fill the gaps in sparse weekly series and smooth each series.

    Solves the smoother's tridiagonal system with a forward and a backward pass. Each pass advances
    all series in the batch one week at a time, so the cost is linear in the output size.
    """
    entry_counts = weeks.value_lengths().to_numpy()
    flat_weeks = weeks.flatten().to_numpy()
    lengths = (
        np.maximum.reduceat(flat_weeks, np.cumsum(entry_counts) - entry_counts) + 1
    )
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    dense = np.zeros(offsets[-1], dtype=np.int64)
    dense[np.repeat(offsets[:-1], entry_counts) + flat_weeks] = (
        units.flatten().to_numpy()
    )

    # Sort by descending length so that the series still active in a given week form a prefix.
    starts = offsets[:-1][np.argsort(-lengths)]
    active_counts = len(lengths) - np.cumsum(np.bincount(lengths))
    level = dense.astype(np.float64)
    variances = [0.5]
    for step in range(1, lengths.max()):
        variances.append((variances[-1] + 1) / (variances[-1] + 2))
        idx = starts[: active_counts[step]] + step
        level[idx] = level[idx - 1] + variances[step] * (level[idx] - level[idx - 1])
    for step in range(lengths.max() - 2, -1, -1):
        idx = starts[: active_counts[step + 1]] + step
        level[idx] += (
            variances[step] / (variances[step] + 1) * (level[idx + 1] - level[idx])
        )

    series = [pa.ListArray.from_arrays(offsets, values) for values in (dense, level)]
    return pa.StructArray.from_arrays(series, names=["units", "smoothed"])


def filter_squared_errors(moments: np.ndarray, noise_ratios: np.ndarray) -> np.ndarray:
    """Return the local-level filter's sum of squared one-step errors for each noise ratio.

    Each error is the week's first difference plus the uncorrected part of the previous error. It is
    therefore linear in the differences, whose summed outer products are `moments`.
    """
    coefficients = np.zeros((len(noise_ratios), len(moments)))
    gain = np.ones(len(noise_ratios))
    squared_errors = np.zeros(len(noise_ratios))
    for step in range(len(moments)):
        coefficients *= (1 - gain)[:, None]
        coefficients[:, step] = 1
        squared_errors += (coefficients @ moments * coefficients).sum(axis=1)
        gain = (gain + noise_ratios) / (gain + noise_ratios + 1)
    return squared_errors


def best_noise_ratios(moments: pa.Array, low: float, high: float) -> pa.Array:
    """Find the lowest-error noise ratio for each moment matrix by coarse-to-fine grid search."""

    def grid_search(matrix: np.ndarray) -> dict[str, float]:
        default_error = filter_squared_errors(matrix, np.ones(1))[0]
        bounds = (low, high)
        for _ in range(_REFINEMENTS):
            grid = np.geomspace(*bounds, _GRID_POINTS)
            errors = filter_squared_errors(matrix, grid)
            best_idx = errors.argmin()
            bounds = (
                grid[max(best_idx - 1, 0)],
                grid[min(best_idx + 1, _GRID_POINTS - 1)],
            )
        keep_default = low <= 1 <= high and default_error <= errors[best_idx]
        ratio, error = (
            (1.0, default_error) if keep_default else (grid[best_idx], errors[best_idx])
        )
        return {
            "noise_ratio": ratio,
            "best_error": error,
            "default_error": default_error,
        }

    return pa.array([grid_search(np.array(matrix)) for matrix in moments.to_pylist()])
