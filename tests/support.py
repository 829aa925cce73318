"""Test data builders, assertion helpers and reference implementations."""

import csv
from contextlib import contextmanager
from datetime import timedelta
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from shelfcast import ForecastConfig, TreeSettings
from shelfcast.config import DEFAULTS
from shelfcast.schemas import INPUT_TABLES, Table
from shelfcast.sources.storage import Location

# For tests of job outputs or data visibility, where model accuracy is irrelevant.
SMALL_MODEL_CONFIG = ForecastConfig(model=TreeSettings(trees=3))

_ARROW_TYPES = {"int": pa.int32(), "bigint": pa.int64(), "string": pa.string()}


def day(week: int, days_earlier: int = 0) -> int:
    """Return the week's end date minus `days_earlier` days as a yyyyMMdd integer."""
    return int(f"{DEFAULTS.anchor - timedelta(weeks=week, days=days_earlier):%Y%m%d}")


def make_sale_row(sku, week, units=1, price="10", list_price="12", days_earlier=0):
    return (day(week, days_earlier), sku, units, price, list_price)


def make_weekly_sale_rows(sku, series):
    """Return one sale row per week in `series`, starting at week 0."""
    return [make_sale_row(sku, week, units) for week, units in enumerate(series)]


def make_product_row(
    goods_id, category_levels=(1, 2, 3, -1, -1), brand="brand", season=0
):
    return (goods_id, *category_levels, brand, season)


def write_parquet(path: Path, table: Table, rows) -> None:
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in table.columns.items()}
    )
    records = [dict(zip(table.columns, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_csv_file(path: Path, header, rows, encoding="utf-8") -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding=encoding) as file:
        csv.writer(file).writerows([list(header), *rows])


def write_parquet_tables(data_dir: Path, **tables) -> str:
    for table in INPUT_TABLES:
        write_parquet(
            data_dir / f"{table.name}.parquet", table, tables.get(table.name, [])
        )
    return str(data_dir)


def write_csv_tables(data_dir: Path, **tables) -> str:
    for table in INPUT_TABLES:
        if table.name in tables:
            write_csv_file(
                data_dir / f"{table.name}.csv", table.columns, tables[table.name]
            )
    return str(data_dir)


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as conn:
        for table in INPUT_TABLES:
            conn.sql(
                f"CREATE VIEW {table.name} AS FROM '{data_dir}/{table.name}.parquet'"
            )
        return pa.table(conn.sql(query).arrow())


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names, types, nulls and values in any row order (floats within 1e-9)."""
    tables = [
        data if isinstance(data, pa.Table) else data.toArrow()
        for data in (actual, expected)
    ]
    assert tables[0].column_names == tables[1].column_names
    assert len(tables[0]) == len(tables[1])
    sort_keys = [
        (field.name, "ascending")
        for field in tables[0].schema
        if not pa.types.is_floating(field.type) and not pa.types.is_list(field.type)
    ]
    tables = [table.sort_by(sort_keys) for table in tables]
    for name in tables[0].column_names:
        actual_col, expected_col = (table[name].combine_chunks() for table in tables)
        if pa.types.is_list(actual_col.type):
            assert actual_col.value_lengths() == expected_col.value_lengths(), name
            actual_col, expected_col = actual_col.flatten(), expected_col.flatten()
        assert actual_col.type == expected_col.type, name
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null() == expected_col.is_null(), name
            values = (
                column.fill_null(0).to_numpy() for column in (actual_col, expected_col)
            )
            np.testing.assert_allclose(
                *values, rtol=1e-9, atol=1e-9, equal_nan=False, err_msg=name
            )
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist(), name


def to_pandas(df: DataFrame, *index: str) -> pd.DataFrame:
    pdf = df.toArrow().to_pandas()
    return (
        pdf.set_index(list(index), verify_integrity=True).sort_index() if index else pdf
    )


def rank_correlation(x: pd.Series, y: pd.Series) -> float:
    return pd.concat([x, y], axis=1).dropna().rank().corr().iloc[0, 1]


def least_squares_smoother(series) -> np.ndarray:
    """Smooth by minimising squared residuals (the first counted twice) and first differences."""
    identity = np.eye(len(series))
    design_matrix = np.vstack([identity[:1], identity, np.diff(identity, axis=0)])
    return np.linalg.lstsq(
        design_matrix, [series[0], *series, *[0] * (len(series) - 1)]
    )[0]


@contextmanager
def session_settings(spark, settings: dict[str, str]):
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After an action on `df`, this is the final AQE plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


def stop_before_writing(marker: str):
    """Return a context manager that fails a job just before it writes a path ending in `marker`."""
    original_write_line = Location.write_line

    def write_or_fail(storage_path, *args):
        if storage_path.path.endswith(marker):
            raise SimulatedJobFailure(marker)
        original_write_line(storage_path, *args)

    return mock.patch.object(Location, "write_line", write_or_fail)
