"""Partitioning of training data for MLlib's iterative estimators."""

import math

from pyspark.sql import DataFrame

from shelfcast.errors import InputError
from shelfcast.sources.scratch import ensure_checkpoint_dir

# Training runs hundreds of short jobs. Launching a task and merging its statistics costs about as
# much as processing this many rows, so the optimal partition count grows with sqrt(row count).
TASK_COST_IN_ROWS = 15_000
MAX_ROWS_PER_TASK = 250_000


def repartition_for_training(df: DataFrame, key: str) -> DataFrame:
    """Repartition and sort within partitions by `key`, scaling the partition count to the data.

    The deterministic order makes seeded sampling, and hence the model, independent of storage
    layout. `df` is counted here and read again by the estimator, so it should be materialized.
    """
    row_count = df.count()
    if row_count == 0:
        raise InputError("there are no rows to train on")
    # MLlib only truncates lineage between iterations if a checkpoint directory is set.
    ensure_checkpoint_dir(df.sparkSession)
    n_partitions = max(
        math.sqrt(row_count / TASK_COST_IN_ROWS), row_count / MAX_ROWS_PER_TASK
    )
    return df.repartition(math.ceil(n_partitions), key).sortWithinPartitions(key)
