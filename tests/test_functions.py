"""Tests for column functions against Python reference implementations."""

import re
import statistics
from datetime import date, datetime
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.config import DEFAULTS
from shelfcast.functions import (
    aggregates,
    dates,
    kernels,
    prices,
    products,
    series,
    smoothing,
)
from shelfcast.sources.tables import small_table
from tests.odd_shop import BAD_DATES, BAD_PRICES
from tests.support import least_squares_smoother

few_examples = settings(max_examples=10, deadline=None, database=None)
units = st.integers(-(10**6), 10**6)


def evaluate_column(spark, column, values, dtype):
    df = small_table(spark, [(value,) for value in values], f"x {dtype}")
    return [row[0] for row in df.select(column).collect()]


def test_parse_compact_date_matches_strptime(spark):
    def parse_with_strptime(date_key):
        try:
            return datetime.strptime(str(date_key), "%Y%m%d").date()
        except ValueError:
            return None

    date_keys = [
        year * 10000 + mmdd for year in (1900, 2000, 2016, 2018) for mmdd in range(1400)
    ]
    parsed = evaluate_column(spark, dates.parse_compact_date("x"), date_keys, "int")
    assert parsed == [*map(parse_with_strptime, date_keys)]


def test_invalid_dates_parse_to_null(spark):
    date_keys = [None, 2**31 - 1, -(2**31), 2018031, *BAD_DATES]
    assert set(
        evaluate_column(spark, dates.parse_compact_date("x"), date_keys, "int")
    ) == {None}


def test_week_index_counts_backwards_and_is_negative_after_anchor(spark):
    days = [date(2018, 3, day) for day in (24, 23, 17, 16, 10, 9)] + [None]
    weeks = evaluate_column(spark, dates.week_index("x", DEFAULTS.anchor), days, "date")
    assert weeks == [-2, -1, -1, 0, 0, 1, None]


def test_valid_prices_parse_to_exact_decimals(spark):
    raw_prices = ["1,299.50", " 59 ", "0", "-0.0001", "99999999999999.9999", ", 5,"]
    expected = ["1299.5", "59", "0", "-0.0001", "99999999999999.9999", "5"]
    assert evaluate_column(spark, prices.parse_price("x"), raw_prices, "string") == [
        *map(Decimal, expected)
    ]


def test_invalid_prices_parse_to_null(spark):
    raw_prices = [None, "", "5\n", "\t5", "-", "1" * 15, *BAD_PRICES]
    assert set(
        evaluate_column(spark, prices.parse_price("x"), raw_prices, "string")
    ) == {None}


@few_examples
@given(st.lists(st.text("0123456789.,- +e", max_size=8), min_size=50, max_size=100))
def test_parse_price_matches_regex_reference(spark, raw_prices):
    def parse_with_regex(text):
        cleaned = text.replace(",", "").strip(" ")
        return (
            Decimal(cleaned)
            if re.fullmatch(r"-?\d{1,14}(\.\d{1,4})?", cleaned)
            else None
        )

    assert evaluate_column(spark, prices.parse_price("x"), raw_prices, "string") == [
        *map(parse_with_regex, raw_prices)
    ]


def test_season_factors(spark):
    factor = products.season_factor("x", DEFAULTS.season_factors)
    assert evaluate_column(spark, factor, [0, 1, 2, 3, 4, 5, None], "int") == [
        1,
        0.9,
        0.9,
        0.9,
        0.5,
        1,
        1,
    ]


@few_examples
@given(st.lists(units, min_size=1, max_size=20))
def test_smoother_matches_least_squares_solution(spark, values):
    column = smoothing.smooth_series("x", len(values))
    (smoothed,) = evaluate_column(spark, column, [values], "array<bigint>")
    np.testing.assert_allclose(smoothed, least_squares_smoother(values), atol=1e-6)


def test_smoother_preserves_constants_exactly_and_propagates_nulls(spark):
    inputs = [[7] * 15, [1] * 14 + [None], None]
    smoothed = evaluate_column(
        spark, smoothing.smooth_series("x", 15), inputs, "array<bigint>"
    )
    assert smoothed == [[7.0] * 15, [None] * 15, [None] * 15]


def test_smoothed_shape_is_scale_invariant(spark):
    inputs = [[factor * week for week in range(15)] for factor in (1, 3, 1001)]
    shapes = evaluate_column(
        spark, smoothing.smoothed_shape("x", 15), inputs, "array<bigint>"
    )
    assert shapes[0] == shapes[1] == shapes[2]
    assert sum(shapes[0]) == pytest.approx(1)


@pytest.mark.parametrize("values", [[4], [3, 1, 2], [5, 5, 0, -2, 9, 5, 0, 1]])
def test_median(spark, values):
    median = series.history_median("x", len(values))
    results = evaluate_column(
        spark, median, [values, [*values[1:], None]], "array<bigint>"
    )
    assert results == [statistics.median(values), None]


def test_constant_across_partitions_has_zero_std_and_null_correlation(spark):
    df = spark.range(1000, numPartitions=7).selectExpr("id AS x", "0.1D AS y")
    result = df.agg(
        aggregates.correlation("x", "y"), aggregates.population_std("y")
    ).first()
    assert tuple(result) == (None, 0.0)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.dictionaries(st.integers(0, 70), units, min_size=1), min_size=1, max_size=8
    )
)
def test_sparse_histories_are_zero_filled_and_smoothed(histories):
    result = kernels.smooth_histories(
        pa.array([list(history) for history in histories]),
        pa.array([list(history.values()) for history in histories]),
    )
    for history, row in zip(histories, result.to_pylist(), strict=True):
        dense = [history.get(week, 0) for week in range(max(history) + 1)]
        assert row["units"] == dense
        np.testing.assert_allclose(
            row["smoothed"], least_squares_smoother(dense), atol=1e-6
        )


def test_smoothing_is_numerically_stable_for_long_histories():
    (row,) = kernels.smooth_histories(
        pa.array([[0, 5000]]), pa.array([[3, 9]])
    ).to_pylist()
    assert len(row["smoothed"]) == 5001
    assert all(0 <= value <= 9 for value in row["smoothed"])
