"""Size checks for choosing between single-task or broadcast plans and partitioned plans.

The choice is controlled by `spark.sql.autoBroadcastJoinThreshold`; setting it to -1 forces
partitioned plans everywhere.
"""

import math

from pyspark.sql import DataFrame, SparkSession

STABLE_PARALLELISM = 8
SPREAD_MIN_BYTES_PER_TASK = 8 * 1024
SPREAD_MAX_BYTES_PER_TASK = 32 * 1024 * 1024
# Above this size per task, a table with at least one file per core needs no repartitioning.
SPREAD_MAX_BYTES_PER_TASK_IN_FILES = 1024 * 1024


def broadcast_limit(spark: SparkSession) -> int:
    """Return the session's auto-broadcast join threshold in bytes."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimiser's size estimate without running a Spark job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size of `df` is within the broadcast threshold."""
    return estimate_size_bytes(df) <= broadcast_limit(df.sparkSession)


def task_slots(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalesces small ones."""
    return spark._jsparkSession.sessionState().conf().numShufflePartitions()


def num_blocks_for(rows: int, rows_per_block: int) -> int:
    """Return the number of blocks (at least one) needed to keep each within `rows_per_block`."""
    return max(1, math.ceil(rows / rows_per_block))


def deterministic_num_blocks(rows: int, min_rows: int, max_rows: int) -> int:
    """Return a cluster-independent block count, for results that depend on the partitioning.

    Small tables are split for parallelism down to `min_rows`; no block exceeds `max_rows`.
    """
    return max(
        min(num_blocks_for(rows, min_rows), STABLE_PARALLELISM),
        num_blocks_for(rows, max_rows),
    )


def repartition_if_small(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small input to use idle cores before expensive per-row work.

    Skips the shuffle if the input's size or file count already provides enough parallelism.
    """
    size_bytes = estimate_size_bytes(df)
    num_slots = task_slots(df.sparkSession)
    num_partitions = min(num_slots, size_bytes // SPREAD_MIN_BYTES_PER_TASK)
    if num_partitions < 2 or size_bytes > num_slots * SPREAD_MAX_BYTES_PER_TASK:
        return df
    exceeds_file_threshold = size_bytes > num_slots * SPREAD_MAX_BYTES_PER_TASK_IN_FILES
    if exceeds_file_threshold and not keys and len(df.inputFiles()) >= num_slots:
        return df
    return df.repartition(num_partitions, *keys)
