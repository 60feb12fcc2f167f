"""Size estimation and partitioning helpers for scaling jobs from a laptop to a large cluster."""

from pyspark.sql import DataFrame, SparkSession

MIB = 1024 * 1024

# Below the minimum, task overhead dominates; above the maximum, a task may spill.
MIN_TASK_BYTES = MIB // 4
MAX_TASK_BYTES = 128 * MIB


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate without running a job. Joins tend to inflate it."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def plan_hash(df: DataFrame) -> int:
    """Return the semantic hash of the DataFrame's optimized plan."""
    return df._jdf.queryExecution().optimizedPlan().semanticHash()


def fits_broadcast(df: DataFrame) -> bool:
    """Whether ``rows`` is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive coalescing."""
    return spark._jconf.numShufflePartitions()


def compute_task_count(spark: SparkSession, n_bytes: int) -> int:
    """Return the task count for ``n_bytes`` of input, using all cores if it is large enough."""
    usable_cores = min(spark.sparkContext.defaultParallelism, n_bytes // MIN_TASK_BYTES)
    return max(1, usable_cores, n_bytes // MAX_TASK_BYTES)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a table with few files to increase parallelism before expensive per-row work.

    A table with enough files or bytes to use every core is returned without a shuffle.
    """
    spark = df.sparkSession
    n_tasks = compute_task_count(spark, estimate_size_bytes(df))
    if (
        n_tasks > spark.sparkContext.defaultParallelism
        or len(df.inputFiles()) >= n_tasks
    ):
        return df
    return df.repartition(n_tasks)
