"""Deduplication and mode operators that select one row or value per key.

These use aggregations instead of window functions. Partial aggregation reduces each key to one
candidate per task, so even a key with billions of rows shuffles only one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, negative, struct, when


def deduplicate_by_max(
    df: DataFrame, key: str, order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the row with the largest ``order_by`` values for each key. Nulls sort lowest.

    The remaining columns break ties in schema order, so the result is independent of input order.
    Any ``aggregates`` are computed over all rows for the key and appended as extra columns.
    """
    sort_columns = _get_sort_columns(df, key, order_by)
    return _deduplicate(df, key, F.max(struct(*sort_columns)), aggregates)


def deduplicate_by_min(
    df: DataFrame, key: str, order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Like ``deduplicate_by_max``, but return the smallest row. Nulls sort highest."""
    nulls_last_columns = []
    for column in _get_sort_columns(df, key, order_by):
        nulls_last_columns += [isnull(column).alias(f"_no_{column}"), column]
    return _deduplicate(df, key, F.min(struct(*nulls_last_columns)), aggregates)


def _get_sort_columns(df: DataFrame, key: str, order_by: Sequence[str]) -> list[str]:
    return [
        *order_by,
        *(column for column in df.columns if column not in (key, *order_by)),
    ]


def _deduplicate(
    df: DataFrame, key: str, row_selector: Column, aggregates: Sequence[Column]
) -> DataFrame:
    aggregated_df = df.groupBy(key).agg(row_selector.alias("_row"), *aggregates)
    row_columns = [
        column if column == key else f"_row.{column}" for column in df.columns
    ]
    return aggregated_df.select(*row_columns, *aggregated_df.columns[2:])


def weighted_mode(value_column: str, weight_column: str) -> Column:
    """Aggregate to the non-null value with the highest weight; ties go to the smallest value."""
    candidate = when(
        isnotnull(value_column),
        struct(negative(weight_column).alias("_rank"), value_column),
    )
    return F.min(candidate)[value_column]


def get_mode_per_key(
    df: DataFrame, key: str, value_column: str, weight_column: str | None = None
) -> DataFrame:
    """Return each key's most frequent non-null value, or null if none; ties go to the smallest.

    Also returns ``n_votes``, the row count for that value, and ``n_rows``, the row count for the
    key. For pre-aggregated input, pass the count column as ``weight_column``.
    """
    value_counts_df = df.groupBy(key, value_column).agg(
        F.sum(weight_column or lit(1)).alias("count")
    )
    return value_counts_df.groupBy(key).agg(
        weighted_mode(value_column, "count").alias(value_column),
        F.max(when(isnotnull(value_column), col("count"))).alias("n_votes"),
        F.sum("count").alias("n_rows"),
    )
