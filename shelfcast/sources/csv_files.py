"""Read and write UTF-8 CSV files with headers, preserving whitespace, commas and quotes."""

import csv
from collections import Counter
from functools import reduce
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    expr,
    lit,
    mode,
    struct,
    when,
)

from shelfcast.errors import InputError
from shelfcast.schemas import Table
from shelfcast.sources.listing import FILE_ID, escape_glob, aggregate_first_lines
from shelfcast.sources.storage import Location

CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # Types are declared, never inferred, so ISO dates can use Spark's faster default parser.
    "preferDate": "false",
}
# Limits part file size, so reads stay parallel even when files are not splittable.
ROWS_PER_FILE = 2_000_000
# Higher compression levels are several times slower and save little extra space.
_FAST_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def scan_csv(
    spark: SparkSession,
    path: str,
    table: Table,
    multiline: bool = False,
    line_end: str | None = None,
) -> DataFrame:
    """Read the table's columns by name from a CSV file or a folder of CSV files.

    Spark applies a schema by position, so tasks first read every file's header, and each distinct
    header is scanned with its own column order. A missing column in any file fails immediately,
    before any data is read; a value that does not match its declared type fails at read time.
    """
    if not Location(spark, path).exists():
        raise InputError(f"{path} does not exist")
    scans = []
    for line, sample_file, file_filter in _group_files_by_header(spark, path):
        header = _parse_and_validate_header(line, table, sample_file)
        reader = spark.read.schema(build_csv_schema(header, table)).options(
            **CSV_OPTIONS, mode="FAILFAST"
        )
        df = reader.csv(
            escape_glob(path),
            multiLine=multiline,
            lineSep=line_end,
            recursiveFileLookup=True,
        )
        scans.append(cast_columns(df.filter(file_filter), table))
    return reduce(DataFrame.union, scans)


def write_csv(df: DataFrame, path: str, compressed: bool = False) -> None:
    """Write a folder of CSV part files with headers, overwriting any previous or partial output.

    With `compressed`, the parts are `.csv.gz` files, which the readers here handle transparently.
    """
    writer = df.write.options(**CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE)
    if compressed:
        writer = writer.options(**_FAST_GZIP_OPTIONS)
    writer.mode("overwrite").csv(Location(df.sparkSession, path).as_output())


def read_written_csv(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read `write_csv` output. Part files are small, so multiline mode costs no parallelism."""
    return scan_csv(spark, path, table, multiline=True, line_end="\n")


def read_sample_header(
    spark: SparkSession, folder: str, table: Table
) -> tuple[str, ...]:
    """Return one file's validated header, or the table's columns if the folder has no files."""
    first_blocks = spark.read.text(folder).filter("_metadata.file_block_start = 0")
    first = (
        first_blocks.filter("trim(value) != ''")
        .select("value", "_metadata.file_path")
        .first()
    )
    return (
        _parse_and_validate_header(first.value, table, first.file_path)
        if first
        else tuple(table.columns)
    )


def build_csv_schema(header: tuple[str, ...], table: Table) -> str:
    """Build the DDL schema for a file with this header. Compact dates are read as strings."""
    dtypes = {**table.columns, **dict.fromkeys(_compact_date_columns(table), "string")}
    name_counts = Counter(name.lower() for name in header)

    def column_ddl(position: int, name: str) -> str:
        is_usable = name in dtypes or (
            name.isidentifier() and name_counts[name.lower()] == 1
        )
        return (
            f"`{name}` {dtypes.get(name, 'string')}"
            if is_usable
            else f"`{position}` string"
        )

    return ", ".join(column_ddl(position, name) for position, name in enumerate(header))


def cast_columns(df: DataFrame, table: Table) -> DataFrame:
    """Select the declared columns, casting compact dates to int (0, an invalid date, on failure).

    Empty fields stay null, except in the non-null key column, where they become empty strings.
    """
    columns = {name: name for name in table.columns}
    if table.key:
        columns[table.key] = f"coalesce({table.key}, '') AS {table.key}"
    for name in _compact_date_columns(table):
        cast_expr = f"IF(length({name}) <= 8, try_cast({name} AS INT), NULL)"
        columns[name] = f"IF({name} IS NULL, NULL, coalesce({cast_expr}, 0)) AS {name}"
    return df.selectExpr(*columns.values())


def _compact_date_columns(table: Table) -> list[str]:
    return ["data_date"] if table.columns.get("data_date") == "int" else []


def _group_files_by_header(
    spark: SparkSession, path: str
) -> list[tuple[str, str, Column]]:
    """Return a (header line, sample file, file filter) tuple for each distinct header."""
    lines, common_header, sample_file = aggregate_first_lines(
        spark, path, collect_set("line"), mode("line"), F.min("file")
    )
    if not lines:
        raise InputError(f"{path} holds no CSV file with a header")
    # Collect only files that differ from the most common header, so none if all headers match.
    other_files = []
    header_differs = col("line") != common_header
    if len(lines) > 1:
        other_files_agg = collect_list(
            when(header_differs, struct("line", "file", "id"))
        )
        sample_agg = F.min(when(~header_differs, col("file")))
        other_files, sample_file = aggregate_first_lines(
            spark, path, other_files_agg, sample_agg
        )
    layouts, has_common_header = [], lit(True)
    for line, group in groupby(sorted(other_files), key=itemgetter(0)):
        _, files, ids = zip(*group)
        file_filter = expr(f"{FILE_ID} IN ({', '.join(map(str, ids))})")
        layouts.append((line, files[0], file_filter))
        has_common_header &= ~file_filter
    return [(common_header, sample_file, has_common_header), *layouts]


def _parse_and_validate_header(line: str, table: Table, file: str) -> tuple[str, ...]:
    header = tuple(next(csv.reader([line.removeprefix(_BYTE_ORDER_MARK)])))
    if missing := [name for name in table.columns if name not in header]:
        raise InputError(f"{file} lacks the columns {', '.join(missing)}")
    if duplicates := [name for name in table.columns if header.count(name) > 1]:
        raise InputError(f"{file} repeats the columns {', '.join(duplicates)}")
    return header
