"""Persisted running sums with exactly-once batch updates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillroll.sources.warehouse import Warehouse


def accumulate_running_sums(
    target: Warehouse, table: str, deltas: DataFrame, keys: Sequence[str], batch_id: int
) -> DataFrame:
    """Return the sums in ``table`` plus a batch's ``deltas``, for the caller to write back.

    Every row carries the ``batch_id`` of the last batch applied. The table is overwritten in
    full, so a batch replayed after a restart finds its id already recorded and adds nothing.
    """
    deltas = deltas.withColumn("batch_id", lit(batch_id).cast("bigint"))
    combined = deltas
    if (existing := target.read_for_update(table, deltas.schema)) is not None:
        is_new_batch = (
            col("batch_id")
            > existing.selectExpr("coalesce(max(batch_id), -1)").scalar()
        )
        combined = existing.unionByName(deltas.where(is_new_batch))
    sum_exprs = (
        F.sum(field.name).cast(field.dataType).alias(field.name)
        for field in deltas.drop(*keys, "batch_id").schema
    )
    return combined.groupBy(*keys).agg(
        *sum_exprs, lit(batch_id).cast("bigint").alias("batch_id")
    )
