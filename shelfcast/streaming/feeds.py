"""File stream source, with append and upsert sinks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shelfcast.config import InputRules
from shelfcast.errors import InputError
from shelfcast.schemas import Table
from shelfcast.sources.csv_files import (
    CSV_OPTIONS,
    read_sample_header,
    build_csv_schema,
    cast_columns,
)
from shelfcast.sources.storage import Location
from shelfcast.sources.tables import scan_with_rules
from shelfcast.sources.upsert import Transform, UpsertTable

_CHECKPOINT_DIR = "_checkpoint"


def read_file_stream(
    spark: SparkSession,
    input_dir: str,
    table: Table,
    file_format: str = "parquet",
    max_files_per_trigger: int | None = None,
    rules: InputRules = InputRules(),
) -> DataFrame:
    """Stream raw rows from files moved into `input_dir`, parsed and typed according to `rules`.

    CSV columns are selected by name, so any order and extra columns are allowed. A stream has a
    fixed schema, taken from the header of existing files or, if there are none, from `table`.
    A file with different column positions fails the stream.
    """
    reader = spark.readStream
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def scan(source_table: Table) -> DataFrame:
        if file_format != "csv":
            return reader.format(file_format).schema(source_table.ddl).load(input_dir)
        strict_reader = reader.options(
            **CSV_OPTIONS, mode="FAILFAST", enforceSchema=False
        )
        schema = build_csv_schema(
            read_sample_header(spark, input_dir, source_table), source_table
        )
        return cast_columns(
            strict_reader.csv(input_dir, schema, multiLine=rules.multiline),
            source_table,
        )

    return scan_with_rules(scan, table, rules)


def append_stream(
    stream: DataFrame, table_dir: str, every: str | None = None
) -> StreamingQuery:
    """Append the stream to a Parquet table. The sink's commit log ensures exactly-once writes."""
    return _start_query(
        stream.writeStream.format("parquet").option("path", table_dir), table_dir, every
    )


def upsert_stream(
    stream: DataFrame,
    table_dir: str,
    keys: Sequence[str],
    combine: Transform,
    every: str | None = None,
    pre_aggregate: Transform | None = None,
) -> StreamingQuery:
    """Upsert each micro-batch, merging with `combine` and writing only the affected keys.

    The batch is first reduced to one row per key by `pre_aggregate`, which defaults to `combine`.
    """
    table = UpsertTable(stream.sparkSession, table_dir, keys)
    checkpoint = Location(stream.sparkSession, table_dir) / _CHECKPOINT_DIR
    if table.has_applied("batch-0") and not checkpoint.exists():
        raise InputError(
            f"{checkpoint} is gone, so which files the table holds is unknown"
        )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(f"batch-{batch_id}", (pre_aggregate or combine)(batch_df), combine)

    return _start_query(stream.writeStream.foreachBatch(upsert_batch), table_dir, every)


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()


def _start_query(
    writer: DataStreamWriter, table_dir: str, every: str | None
) -> StreamingQuery:
    """Start the query with trigger interval `every` (e.g. '5 minutes'), or `availableNow` if unset.

    The checkpoint is stored in the table directory because neither is valid without the other.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return writer.trigger(**trigger).start(
        checkpointLocation=f"{table_dir}/{_CHECKPOINT_DIR}"
    )
