"""Repartitioning with a partition count based on the row count."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

MAX_ROWS_PER_TASK = 500_000
# Below this many rows, a separate task is not worth the overhead.
MIN_ROWS_PER_TASK = 25_000


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition up to `row_count` rows by `keys`, for a grouping, window or join on those keys.

    By default, Spark sizes tasks by compressed bytes and never exceeds the session's shuffle
    partition count. IDs and small numbers take far more space in a hash table or a sort, so a
    stage that keeps about one row of state per input row needs tasks sized by row count.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(
        row_count / MAX_ROWS_PER_TASK, min(row_count / MIN_ROWS_PER_TASK, cores), 1
    )
    return df.repartition(math.ceil(num_tasks), *keys)
