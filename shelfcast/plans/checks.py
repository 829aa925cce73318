"""Runtime data quality counts. Strict mode fails on malformed values but allows missing ones."""

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, nvl

from shelfcast.errors import InputError
from shelfcast.functions.aggregates import alias_columns

log = logging.getLogger(__name__)

Counts = dict[str, int]

MALFORMED = ("invalid_dates", "unreadable_prices")


def compute_quality_counts(
    table_name: str, df: DataFrame, count_exprs: Mapping[str, Column], strict: bool
) -> Counts:
    """Sum each per-row expression in `count_exprs`, then log and return the totals."""
    return _report_counts(
        table_name, df.agg(*_count_aggregates(count_exprs)).first().asDict(), strict
    )


def write_with_quality_counts(
    table_name: str,
    df: DataFrame,
    count_exprs: Mapping[str, Column],
    strict: bool,
    write_fn: Callable[[DataFrame], None],
) -> Counts:
    """Write `df` with `write_fn` and return the same counts as `compute_quality_counts`.

    `write_fn` must not shuffle the rows. The counts are collected as observed metrics during the
    write, which avoids an extra pass. Strict mode computes them before writing instead, so that a
    failed check leaves the previous output intact.
    """
    if strict:
        counts = compute_quality_counts(table_name, df, count_exprs, strict)
        write_fn(df)
        return counts
    observation = Observation()
    write_fn(df.observe(observation, *_count_aggregates(count_exprs)))
    return _report_counts(table_name, observation.get, strict)


def _count_aggregates(count_exprs: Mapping[str, Column]) -> list[Column]:
    return alias_columns(
        {name: nvl(F.sum(expr), lit(0)) for name, expr in count_exprs.items()}
    )


def _report_counts(table_name: str, counts: Counts, strict: bool) -> Counts:
    summary = ", ".join(
        f"{count} {name.replace('_', ' ')}" for name, count in counts.items()
    )
    has_malformed = any(counts.get(name) for name in MALFORMED)
    if strict and has_malformed:
        raise InputError(f"strict run stopped by {table_name}: {summary}")
    log.log(
        logging.WARNING if has_malformed else logging.INFO,
        "%s: %s",
        table_name,
        summary,
    )
    return counts
