"""Size estimation helpers for choosing between small-table and large-table plans."""

import math

from pyspark.sql import DataFrame, SparkSession

# Below this size, task launch overhead outweighs the benefit of more parallelism.
MIN_BYTES_PER_TASK = 64 * 1024
# At or above this size per core, the file splits alone provide enough parallelism.
SUFFICIENT_BYTES_PER_CORE = 16 * 1024 * 1024
# This many narrow rows can be sorted or aggregated in a small fraction of a task's memory.
ROWS_PER_TASK = 1_000_000


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, derived from file sizes without running a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def broadcast_limit(spark: SparkSession) -> int:
    """The session's ``spark.sql.autoBroadcastJoinThreshold`` in bytes."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within the broadcast join threshold."""
    return estimated_bytes(df) <= broadcast_limit(df.sparkSession)


def max_partition_bytes(spark: SparkSession) -> int:
    """The session's ``spark.sql.files.maxPartitionBytes`` in bytes."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before AQE coalescing."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))


def partitions_for(spark: SparkSession, rows: int) -> int:
    """Return the shuffle partition count, increased if needed to stay within ``ROWS_PER_TASK``."""
    return max(shuffle_partitions(spark), math.ceil(rows / ROWS_PER_TASK))


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition a small, highly compressed input across cores before expensive per-row work.

    An input that is large, or already has a file per core, is returned unchanged, so this never
    adds a large shuffle.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size = estimated_bytes(df)
    num_tasks = min(num_cores, size // MIN_BYTES_PER_TASK)
    if size >= num_cores * SUFFICIENT_BYTES_PER_CORE or num_tasks <= max(
        len(df.inputFiles()), 1
    ):
        return df
    return df.repartition(num_tasks)
