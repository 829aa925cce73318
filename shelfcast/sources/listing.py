"""Inspect data files in Spark tasks, returning only aggregates to the driver."""

import re

from pyspark.sql import Column, Observation, SparkSession

# Numeric ID of a row's source file. Filtering on it prunes other files without opening them.
FILE_ID = "xxhash64(_metadata.file_path)"
# Under these settings no file is split, and no two files share a task.
_ONE_FILE_PER_TASK = {
    "spark.sql.files.maxPartitionBytes": "1t",
    "spark.sql.files.openCostInBytes": "1t",
    "spark.sql.files.maxPartitionNum": str(2**31 - 1),
    # Adaptive execution would eliminate an empty stage along with its observed metrics.
    "spark.sql.adaptive.enabled": "false",
}


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark matches the path literally."""
    return re.sub(r"[\[\]{}*?\\]", r"\\\g<0>", path)


def get_file_stats(spark: SparkSession, path: str) -> dict[str, int]:
    """Count the non-empty data `files` at or below a path and their `bytes` without opening any."""
    files = spark.read.load(escape_glob(path), "binaryFile", recursiveFileLookup=True)
    totals = files.selectExpr("count(*) AS files", "coalesce(sum(length), 0) AS bytes")
    return totals.first().asDict()


def aggregate_first_lines(spark: SparkSession, path: str, *aggregates: Column) -> list:
    """Aggregate over each data file's path (`file`), `id` and first non-blank `line`.

    Each file is read by its own task, which `limit(1)` stops after that line. The aggregates are
    observed upstream of the limit, so they see the first line of every file and nothing else.
    """
    probe_session = spark.newSession()
    # Settings outside the `spark.` namespace are file system options, such as credentials.
    fs_conf = {
        key: value for key, value in spark.conf.getAll.items() if key[:6] != "spark."
    }
    for key, value in (fs_conf | _ONE_FILE_PER_TASK).items():
        probe_session.conf.set(key, value)
    lines = probe_session.read.text(
        escape_glob(path), recursiveFileLookup=True
    ).selectExpr("_metadata.file_path AS file", f"{FILE_ID} AS id", "value AS line")
    observation = Observation()
    metrics = (
        aggregate.alias(f"value_{index}") for index, aggregate in enumerate(aggregates)
    )
    first_lines = (
        lines.filter("trim(line) != ''").observe(observation, *metrics).limit(1)
    )
    first_lines.write.save(format="noop", mode="append")
    return list(observation.get.values())
