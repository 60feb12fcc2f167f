"""Equi-joins that handle skewed join keys."""

import math
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    explode,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    try_element_at,
    when,
    xxhash64,
)

from tillroll.sizing import (
    MIB,
    estimate_size_bytes,
    fits_broadcast,
    plan_hash,
    get_shuffle_partitions,
)

JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")

# Keys are counted per hash bucket, so the histogram size is independent of key cardinality.
BUCKETS_PER_TASK = 16
MAX_BUCKETS = 65_536
NULL_BUCKET = -1
MIN_SAMPLE_FRACTION = 0.01
SAMPLE_CACHE_SIZE = 16

# Bucket skew threshold and target rows per salt value, as fractions of the average rows per task.
SKEW_THRESHOLD_RATIO = 1 / 4
SALT_SIZE_RATIO = 1 / 8

REPEAT_BLOCK_SIZE = 1024


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    *,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Return ``df.join(lookup, key, how)``, salting skewed keys in ``df`` to balance tasks.

    Uses a regular join if either side is small enough to broadcast. Otherwise, the join key is
    sampled to detect skewed keys, including null. Rows with those keys are salted, and only the
    corresponding lookup rows are replicated. AQE skew handling is not enough: it doesn't apply
    when one side comes directly from an aggregation on the join key, as most lookups here do.

    Select only the required columns before calling. ``keys_from`` is an optional DataFrame that
    has the same keys as ``df`` but is cheaper to sample, such as the input of an earlier left join.
    """
    if how not in JOIN_TYPES:
        raise ValueError(f"how must be one of {JOIN_TYPES}, not {how!r}")
    key_source = df if keys_from is None else keys_from
    if fits_broadcast(key_source) or fits_broadcast(lookup):
        return df.join(lookup, key, how)

    has_key = col(key).isNotNull()
    n_buckets = min(
        BUCKETS_PER_TASK * get_shuffle_partitions(df.sparkSession), MAX_BUCKETS
    )
    bucket = when(has_key, pmod(xxhash64(key), lit(n_buckets)).cast("int")).otherwise(
        NULL_BUCKET
    )
    bucket_counts = _get_bucket_counts(key_source, bucket)
    lookup = lookup.where(has_key)
    if how in ("inner", "left_semi"):
        df = df.where(has_key)
        bucket_counts.pop(NULL_BUCKET, None)
    salt_counts = _compute_salt_counts(bucket_counts, n_buckets // BUCKETS_PER_TASK)
    if not salt_counts:
        return df.join(lookup, key, how)

    salt_count_map = create_map(*map(lit, chain.from_iterable(salt_counts.items())))
    n_salts = coalesce(try_element_at(salt_count_map, bucket), lit(1))
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    # Use a deterministic salt so that a retried task sends each row to the same partition.
    # Including the partition ID spreads out exact duplicate rows.
    salt = pmod(
        xxhash64(spark_partition_id(), *_get_hashable_columns(df)), n_salts
    ).cast("int")
    return (
        df.withColumn("_salt", salt)
        .join(replicated_lookup, [key, "_salt"], how)
        .drop("_salt")
    )


def _get_hashable_columns(df: DataFrame) -> list[Column]:
    """Return all columns, casting any with maps or variants to string as Spark can't hash them."""
    columns = (
        (col(f"`{name.replace('`', '``')}`"), dtype) for name, dtype in df.dtypes
    )
    return [
        c.cast("string") if "map<" in dtype or "variant" in dtype else c
        for c, dtype in columns
    ]


@dataclass(frozen=True)
class _KeySample:
    """A join key sample, compared by plan hash and estimated size for caching."""

    plan: int
    n_bytes: int
    sample: DataFrame = field(compare=False)


def _get_bucket_counts(df: DataFrame, bucket: Column) -> dict[int, int]:
    """Return sampled row counts per bucket, cached across joins on the same table and key.

    The counts affect only partitioning, never the join result.
    """
    fraction = min(1.0, max(MIN_SAMPLE_FRACTION, MIB / (estimate_size_bytes(df) + 1)))
    buckets = df.select(bucket)
    sample = df.sample(fraction, seed=0).select(bucket.alias("slot"))
    return dict(
        _count_sample_buckets(
            _KeySample(plan_hash(buckets), estimate_size_bytes(buckets), sample)
        )
    )


@lru_cache(maxsize=SAMPLE_CACHE_SIZE)
def _count_sample_buckets(probe: _KeySample) -> tuple[tuple[int, int], ...]:
    return tuple(map(tuple, probe.sample.groupBy("slot").count().collect()))


def _compute_salt_counts(bucket_counts: dict[int, int], n_tasks: int) -> dict[int, int]:
    avg_rows_per_task = sum(bucket_counts.values()) / n_tasks
    return {
        bucket: math.ceil(n_rows / (SALT_SIZE_RATIO * avg_rows_per_task))
        for bucket, n_rows in bucket_counts.items()
        if n_rows > SKEW_THRESHOLD_RATIO * avg_rows_per_task
    }


def filter_by_key_range(df: DataFrame, reference: DataFrame, key: str) -> DataFrame:
    """Prefilter a large ``df`` to the key range of ``reference``, as no other rows can match.

    With time-ordered IDs, a month of receipts spans a narrow range. The bounds are pushed down to
    the scan, so the rest of a large table is never shuffled and most of it is never read. With
    other IDs the filter is still correct but has no benefit.
    """
    if fits_broadcast(df):
        return df
    min_key, max_key = reference.agg(F.min(key), F.max(key)).first()
    return df.where(col(key).between(lit(min_key), lit(max_key)))


def distinct_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the distinct non-null values of ``key``, which can be joined without fan-out."""
    return df.select(key).where(col(key).isNotNull()).distinct()


def with_match_flag(
    df: DataFrame, parent: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add a non-null boolean ``flag_col``, true if the key is non-null and exists in ``parent``."""
    parent_keys = distinct_keys(parent, key).withColumn(flag_col, lit(True))
    return salted_join(df, parent_keys, key, "left").fillna({flag_col: False})


def find_unmatched_groups(groups: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Return the rows of an aggregate by ``key`` whose key is null or missing from ``parent``.

    Uses a left join because Spark would push an anti-join below the aggregation, where it would
    run on the raw rows and their skewed keys.
    """
    parent_keys = distinct_keys(parent, key).withColumn("_known", lit(True))
    return (
        groups.join(parent_keys, key, "left")
        .where(isnull("_known"))
        .select(*groups.columns)
    )


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times and drop that column. Counts must be positive.

    Copies are repartitioned in blocks, so even a billion copies of one row are spread across
    all tasks.
    """
    block_starts = sequence(lit(0), col(count_col) - 1, lit(REPEAT_BLOCK_SIZE))
    blocks = df.withColumn("_start", explode(block_starts))
    block_size = least(col(count_col) - col("_start"), lit(REPEAT_BLOCK_SIZE))
    return (
        blocks.repartition(get_shuffle_partitions(df.sparkSession))
        .withColumn("_copy", explode(sequence(lit(1), block_size)))
        .drop(count_col, "_start", "_copy")
    )
