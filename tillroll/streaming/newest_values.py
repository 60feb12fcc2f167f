"""Stateful conversion of a versioned stream into a changelog of the latest value per key."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    current_timestamp,
    expr,
    isnotnull,
    lit,
    struct,
)

from tillroll.sizing import MIB

_MIN_VERSION = -(2**63)

# Approximate number of bytes a task buffers before dropping stale rows.
COMPARED_BYTES = 32 * MIB


def build_latest_value_changelog(
    stream: DataFrame, key: str, version: Column, value: Column
) -> DataFrame:
    """On each key update, emit the new ``value`` struct's fields with ``sign`` 1 and the old with -1.

    The latest row has the highest bigint ``version`` (null is lowest), with ties broken by
    ``line_id``. A batch only accesses state for its own keys, and each task first drops stale rows
    locally, which avoids shuffling all of a hot key's rows to one task or keeping them all in state.

    The result must be written in update mode. State is held in a built-in aggregation to avoid a
    Python call per key. An aggregation doesn't expose its previous value, so it retains every row
    it receives along with the batch timestamp.
    """
    rows = stream.select(
        col(key).alias("key"),
        coalesce(version, lit(_MIN_VERSION)).alias("version"),
        "line_id",
        value.alias("value"),
    )
    # In a streaming query, this timestamp is constant within a batch, including on replay.
    batch_time = current_timestamp()
    timestamped_row = struct(
        struct("version", "line_id", "value").alias("row"), "batch_time"
    )
    updated_keys = (
        rows.mapInArrow(_drop_stale_versions, rows.schema)
        .withColumn("batch_time", batch_time)
        .groupBy("key")
        .agg(collect_list(timestamped_row).alias("arrivals"))
        .withColumn("now", batch_time)
        .withColumn(
            "earlier", expr("filter(arrivals, arrival -> arrival.batch_time != now)")
        )
    )
    return (
        updated_keys.selectExpr(
            "array_max(arrivals.row) AS newest", "array_max(earlier.row) AS held"
        )
        .where("newest IS DISTINCT FROM held")
        .selectExpr("stack(2, 1, newest.value, -1, held.value) AS (sign, value)")
        .where(isnotnull("value"))
        .select("sign", "value.*")
    )


def _drop_stale_versions(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, n_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        n_bytes += batch.nbytes
        if n_bytes >= COMPARED_BYTES:
            yield from _get_latest_per_key(buffer)
            buffer, n_bytes = [], 0
    if buffer:
        yield from _get_latest_per_key(buffer)


def _get_latest_per_key(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    table = pa.Table.from_batches(batches)
    sorted_table = table.sort_by([("version", "descending"), ("line_id", "descending")])
    keys = sorted_table["key"].combine_chunks().dictionary_encode()
    _, first_indices = np.unique(keys.indices, return_index=True)
    return sorted_table.take(first_indices).to_batches()
