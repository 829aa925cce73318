"""Intermediate tables in the cluster's shared checkpoint folder."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from shelfcast.sources.storage import Location, OwnedFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Writes a DataFrame to storage under a label and returns a DataFrame that reads it back.
MaterialiseFn = Callable[[DataFrame, str], DataFrame]

_setup_lock = threading.Lock()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Set up and return the checkpoint folder. Only local mode falls back to a temporary one."""
    context = spark.sparkContext
    with _setup_lock:
        configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        if context.getCheckpointDir() is None:
            context.setCheckpointDir(
                configured_dir or _create_local_checkpoint_dir(spark)
            )
        return configured_dir or context.getCheckpointDir()


def _create_local_checkpoint_dir(spark: SparkSession) -> str:
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return _create_temp_folder(
        spark, f"file://{tempfile.gettempdir()}", "checkpoints"
    ).path


def _create_temp_folder(spark: SparkSession, parent: str, label: str) -> OwnedFolder:
    folder = Location(spark, parent).new_child(f"shelfcast-{label}-{uuid.uuid4().hex}")
    folder.remove_at_exit()
    return folder


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty shared folder that is deleted when the application exits."""
    return _create_temp_folder(spark, ensure_checkpoint_dir(spark), label).path


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Materialize `rows` as Parquet, so that multiple consumers avoid recomputing it.

    A written table survives executor loss, allows column pruning for each consumer, and gives
    the planner accurate size statistics.
    """
    return _written(rows, f"{create_scratch_folder(rows.sparkSession, label)}/rows")


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[MaterialiseFn]:
    """Yield a `materialize` function whose tables are deleted when the context exits.

    DataFrames used after the context exits must not depend on these tables.
    """
    folder = _create_temp_folder(spark, ensure_checkpoint_dir(spark), "temporary")
    try:
        yield lambda rows, label: _written(rows, f"{folder}/{label}-{uuid.uuid4().hex}")
    finally:
        folder.remove()


def _written(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
