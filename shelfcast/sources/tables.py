"""Locate and read the input tables in a folder."""

from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, unix_date
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.config import InputRules
from shelfcast.errors import InputError
from shelfcast.functions.dates import parse_compact_date
from shelfcast.schemas import ACTIVITY, Table
from shelfcast.sources.csv_files import scan_csv
from shelfcast.sources.storage import Location

_MAX_INT32 = 2**31 - 1


def read_table(
    spark: SparkSession, folder: str, table: Table, rules: InputRules
) -> DataFrame:
    """Read an input table's declared columns from Parquet if present, otherwise from CSV."""
    path = _find_table_path(Location(spark, folder), table, rules)
    return scan_with_rules(
        lambda source: _scan_table(spark, path, source, rules), table, rules
    )


def scan_with_rules(
    scan: Callable[[Table], DataFrame], table: Table, rules: InputRules
) -> DataFrame:
    """Read a table with `scan`, deriving `row_seq` if `rules` say the activity files lack it."""
    if table == ACTIVITY and not rules.numbered_activity:
        return _with_row_seq(scan(table.without("row_seq")))
    return scan(table)


def small_table(spark: SparkSession, rows: Iterable[Sequence], ddl: str) -> DataFrame:
    """Create a small DataFrame (e.g. model coefficients) via Arrow, avoiding Python workers."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def _find_table_path(folder: Location, table: Table, rules: InputRules) -> str:
    custom_name = rules.file_names.get(table.name)
    names = (
        [custom_name] if custom_name else [f"{table.name}.parquet", f"{table.name}.csv"]
    )
    for name in names:
        if (candidate := folder / name).exists():
            return candidate.path
    raise InputError(f"{folder} holds no {' or '.join(names)}")


def _scan_table(
    spark: SparkSession, path: str, table: Table, rules: InputRules
) -> DataFrame:
    if path.endswith(".parquet"):
        return spark.read.schema(table.ddl).parquet(path).selectExpr(*table.columns)
    return scan_csv(spark, path, table, rules.multiline)


def _with_row_seq(activity: DataFrame) -> DataFrame:
    """Add a `row_seq` sort key that orders by date, then by days listed, with nulls last."""
    null_sentinel = lit(_MAX_INT32)
    day = coalesce(unix_date(parse_compact_date("data_date")), null_sentinel).cast(
        "bigint"
    )
    sort_key = day * 2**32 + coalesce("onsale_days", null_sentinel)
    return activity.select(sort_key.alias("row_seq"), "*")
