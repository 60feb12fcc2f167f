"""Ranking operators that avoid sorting an entire table or month in a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    add_months,
    asc_nulls_last,
    broadcast,
    col,
    count_if,
    desc_nulls_last,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    negative,
    pmod,
    row_number,
    shiftright,
    struct,
    xxhash64,
)

from tillroll.sizing import get_shuffle_partitions
from tillroll.sources.scratch import materialize

# Up to this rank, Spark applies a window group limit within each task before the shuffle.
PREFILTER_RANK_LIMIT = 1000

# monotonically_increasing_id stores the row index in this many low bits, and the partition ID above.
POSITION_BITS = 33


def ranking_order(measure: str, tiebreaker: str) -> list[Column]:
    """Return the order used by all rankings: measure descending, tiebreaker ascending, nulls last."""
    return [desc_nulls_last(measure), asc_nulls_last(tiebreaker)]


def top_k(df: DataFrame, measure: str, k: int, tiebreaker: str) -> DataFrame:
    """Return the top ``k`` rows. Only the local top ``k`` of each partition are merged."""
    return df.orderBy(*ranking_order(measure, tiebreaker)).limit(k)


def top_k_per_month(scores: DataFrame, key: str, measure: str, k: int) -> DataFrame:
    """Return the top ``k`` rows per ``scan_month``, with a 1-based ``rank`` column."""
    if k < 1:
        raise ValueError(f"k must be positive, not {k}")

    def filter_top_k(df: DataFrame, *partition_cols: Column | str) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(
            *ranking_order(measure, key)
        )
        return df.withColumn("rank", row_number().over(window)).where(col("rank") <= k)

    if k > PREFILTER_RANK_LIMIT:
        salt = pmod(xxhash64(key), lit(get_shuffle_partitions(scores.sparkSession)))
        scores = filter_top_k(scores, "scan_month", salt)
    top_scores = filter_top_k(scores, "scan_month")
    return top_scores.withColumn("rank", col("rank").cast("bigint"))


def top_k_with_previous_month(
    scores: DataFrame, key: str, measure: str, k: int
) -> DataFrame:
    """Return each month's top ``k`` with ``rank``, ``previous_measure`` and ``previous_rank``.

    ``scores`` must have one row per ``scan_month`` and key; null is a valid key. The previous rank
    is among all keys in the previous calendar month. It is computed by counting higher-ranked
    keys, which avoids sorting the whole month. Only the top ``k`` rows per month are broadcast.
    """
    scores = materialize(scores, "monthly-scores")
    top_scores = top_k_per_month(scores, key, measure, k)
    previous_scores = scores.select(
        add_months("scan_month", 1).alias("_month"),
        col(key).alias("_key"),
        col(measure).alias("previous_measure"),
    )
    join_condition = (col("_month") == col("scan_month")) & col("_key").eqNullSafe(
        col(key)
    )
    matched_scores = previous_scores.join(
        broadcast(top_scores), join_condition, "left_semi"
    )

    comparison_scores = previous_scores.toDF("_month", "_rival", "_rival_measure")
    ranks_at_or_above = _ranking_sort_key(
        "_rival_measure", "_rival"
    ) <= _ranking_sort_key("previous_measure", "_key")
    previous_ranks = (
        comparison_scores.join(broadcast(matched_scores), "_month")
        .groupBy("_month", "_key", "previous_measure")
        .agg(count_if(ranks_at_or_above).alias("previous_rank"))
    )
    return top_scores.join(broadcast(previous_ranks), join_condition, "left").drop(
        "_month", "_key"
    )


def _ranking_sort_key(measure: str, key: str) -> Column:
    """Return a struct that sorts in the same order as ``ranking_order``."""
    return struct(
        negative(measure).alias("measure"),
        isnull(key).alias("no_key"),
        col(key).alias("key"),
    )


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column], output_col: str
) -> DataFrame:
    """Add ``output_col``, a consecutive 1-based row number over all rows sorted by ``order_by``.

    The rows are range-partitioned, sorted and materialized, which fixes each row's position in
    its partition. Only the partition sizes are collected to the driver.
    """
    sorted_df = df.orderBy(*order_by).withColumn(
        "_place", monotonically_increasing_id()
    )
    sorted_df = materialize(sorted_df, "sorted")
    partition_id = shiftright("_place", POSITION_BITS).cast("int")
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(n, 0) for n in range(max(sizes, default=0))), initial=0
    )
    offset = expr(f"array({', '.join(map(str, offsets))})")[partition_id]
    position = col("_place") % (1 << POSITION_BITS)
    return sorted_df.withColumn(output_col, offset + position + 1).drop("_place")
