"""DataFrame helpers for reading document columns, running text kernels and adding the results."""

import pickle
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from tillroll.llm.words import SLICE_BYTES, iter_slices

NULL_ID_SENTINEL = 2**63 - 1


def text_or_empty() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by the empty string."""
    return coalesce(make_valid_utf8("text"), lit(""))


def doc_id_sort_key() -> Column:
    """Return ``doc_id`` as a non-null bigint sort key that orders null ids last."""
    return coalesce(col("doc_id").cast("bigint"), lit(NULL_ID_SENTINEL))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of ``struct_col`` as a top-level column, evaluating the struct only once."""
    name = unique_column_name(df, "result")
    struct_df = df.withColumn(name, struct_col)
    fields = struct_df.schema[name].dataType.names
    return struct_df.withColumns({field: col(name)[field] for field in fields}).drop(
        name
    )


def map_texts(
    kernel: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``kernel`` to ``text`` as an Arrow UDF, in chunks of about ``slice_bytes``."""

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in iter_slices(texts, slice_bytes):
                yield kernel(texts[chunk])

    return arrow_udf(apply_kernel, return_type)(text_or_empty())


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a bounded-size model along with its code, so executors don't need to import it."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(model))


class _CloudpickleWrapper:
    def __init__(self, model: object) -> None:
        self.model = model

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.model),)
