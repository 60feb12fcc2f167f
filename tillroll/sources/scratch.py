"""Scratch space on shared storage, so that intermediate results survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# For jobs that materialize many steps: delete each step's shuffle files as soon as it is written.
EAGER_SHUFFLE_CLEANUP = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared ``spark.checkpoint.dir`` directory."""
    return (
        f"{_get_checkpoint_dir(spark).rstrip('/')}/tillroll/{label}-{uuid.uuid4().hex}"
    )


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillroll-"))
    return sc.getCheckpointDir()


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to scratch space and read them back.

    This truncates the lineage, avoids recomputation, and gives Spark accurate size statistics.
    """
    spark = rows.sparkSession
    path = scratch_folder(spark, label)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_count(
    rows: DataFrame, label: str, count: Column
) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and observe the ``count`` aggregate during the same write."""
    observation = Observation()
    materialized = materialize(rows.observe(observation, count.alias("n")), label)
    return materialized, observation.get["n"]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within the context. Lineage is preserved, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
