"""Staged tables that pass data between runs, with a manifest to verify completeness."""

import json

from pyspark.sql import DataFrame, SparkSession

from shelfcast.errors import InputError
from shelfcast.schemas import Table
from shelfcast.sources.csv_files import read_written_csv, write_csv
from shelfcast.sources.listing import get_file_stats, escape_glob
from shelfcast.sources.storage import Location

MANIFEST = "_manifest.json"


def stage_table(
    df: DataFrame, folder: str, table: Table, file_format: str = "csv"
) -> None:
    """Write the table's columns to `<folder>/<table name>`. The manifest is written last."""
    target = Location(df.sparkSession, folder) / table.name
    if file_format == "csv":
        write_csv(df.select(*table.columns), target.path, compressed=True)
    else:
        df.select(*table.columns).write.save(
            target.as_output(), file_format, mode="overwrite"
        )
    file_stats = get_file_stats(df.sparkSession, target.path)
    (target / MANIFEST).write_line(json.dumps({"format": file_format, **file_stats}))


def read_staged(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read a staged table's columns by name, failing on missing, incomplete or resized files."""
    source = Location(spark, folder) / table.name
    manifest = _read_manifest(source)
    file_format = manifest.pop("format")
    if manifest != get_file_stats(spark, source.path):
        raise InputError(
            f"{source} does not hold the files that were staged; stage it again"
        )
    if file_format == "csv":
        return read_written_csv(spark, source.path, table)
    return spark.read.load(escape_glob(source.path), file_format, table.ddl)


def _read_manifest(folder: Location) -> dict[str, int | str]:
    manifest = folder / MANIFEST
    try:
        return json.loads(manifest.first_line() if manifest.exists() else "")
    except json.JSONDecodeError:
        raise InputError(
            f"{folder} is missing or half written; stage it again"
        ) from None
