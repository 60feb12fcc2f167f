"""Generic data quality checks. Only nulls count as missing; empty strings do not."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    desc,
    isnotnull,
    isnull,
    lit,
    when,
)

from tillroll.errors import DuplicateKeyError
from tillroll.functions.numbers import ratio, sum_or_zero
from tillroll.operators.choosing import weighted_mode
from tillroll.operators.joins import salted_join, distinct_keys, find_unmatched_groups
from tillroll.operators.percentiles import above_percentile
from tillroll.operators.reshaping import unpivot_columns


def profile_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row with ``total_rows``, ``non_null_<column>`` and ``missing_<column>`` counts."""
    return df.selectExpr(
        "count(*) AS total_rows",
        *(f"count(`{column}`) AS `non_null_{column}`" for column in columns),
        *(f"count(*) - count(`{column}`) AS `missing_{column}`" for column in columns),
    )


def profile_nulls_by_key(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with its null count and null distribution across non-null keys.

    ``keys_affected`` counts keys with any null and ``keys_without_value`` keys with only nulls.
    ``top_key`` is the key with the most nulls (``top_key_rows``); ties go to the smallest key.
    """
    null_counts = (count_if(isnull(column)).alias(column) for column in columns)
    per_key_df = df.groupBy(key).agg(count("*").alias("_n_rows"), *null_counts)

    def build_metrics(column: str) -> dict[str, Column]:
        n_nulls = when(isnotnull(key), col(column))
        return {
            "missing_rows": sum_or_zero(column),
            "keys_affected": count_if(n_nulls > 0),
            "keys_without_value": count_if(n_nulls == col("_n_rows")),
            "top_key": when(F.max(n_nulls) > 0, weighted_mode(key, column)),
            "top_key_rows": coalesce(F.max(n_nulls), lit(0)),
        }

    return per_key_df.select(
        unpivot_columns("column_name", {name: build_metrics(name) for name in columns})
    )


def null_rate(df: DataFrame, column: str) -> DataFrame:
    """Return one row with ``pct``, the fraction of null values, or null for an empty table."""
    return df.agg(ratio(count_if(isnull(column)), count("*")).alias("pct"))


def all_null(columns: Sequence[str]) -> Column:
    """Return a predicate that is true when all of the columns are null."""
    return reduce(and_, map(isnull, columns))


def profile_completeness(
    df: DataFrame, key: str, rules: Mapping[str, Column]
) -> DataFrame:
    """Return one row with ``total_rows``, ``distinct_keys`` and each rule's matching row count."""
    return df.agg(
        count("*").alias("total_rows"),
        count_distinct(key).alias("distinct_keys"),
        *(count_if(rule).alias(name) for name, rule in rules.items()),
    )


def count_duplicates(key: str) -> Column:
    """Return an aggregate that counts the rows beyond the first for each non-null key."""
    return count(key) - count_distinct(key)


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return each duplicate key with its row count ``cnt``. Nulls are grouped as one key."""
    return df.groupBy(key).agg(count("*").alias("cnt")).where(col("cnt") > 1)


def find_duplicate_rows(df: DataFrame, key: str) -> DataFrame:
    """Return all rows whose non-null key occurs more than once."""
    duplicate_keys_df = find_duplicate_keys(df, key).select(key)
    return salted_join(df, duplicate_keys_df, key, "left_semi").select(*df.columns)


def duplicate_rate(df: DataFrame, key: str, match_columns: Sequence[str]) -> DataFrame:
    """Return one row with the count and share of non-null keys duplicated on ``match_columns``."""
    group_counts_df = df.where(isnotnull(key)).groupBy(key, *match_columns).count()
    per_key_df = group_counts_df.groupBy(key).agg(F.max("count").alias("most_copies"))
    n_duplicated = count_if(col("most_copies") > 1)
    n_keys = count("*")
    return per_key_df.agg(
        n_duplicated.alias(f"num_duplicated_{key}"),
        n_keys.alias(f"num_total_{key}"),
        ratio(n_duplicated, n_keys).alias("duplicated_pct"),
    )


def find_duplicate_conflicts(df: DataFrame, key: str) -> DataFrame:
    """Return the row count, version count and conflicting columns per duplicate non-null key.

    Comparisons are null-safe: null is treated as a value that equals only null.
    """

    def name_if_conflicting(column: str) -> Column:
        is_partly_null = count(column).between(1, count("*") - 1)
        return when(is_partly_null | (F.min(column) != F.max(column)), column)

    versions_df = df.where(isnotnull(key)).groupBy(*df.columns).count()
    conflicts = [name_if_conflicting(column) for column in df.columns if column != key]
    per_key_df = versions_df.groupBy(key).agg(
        F.sum("count").alias("n_rows"),
        count("*").alias("n_versions"),
        concat_ws(",", *conflicts).alias("conflicting_columns"),
    )
    return per_key_df.where(col("n_rows") > 1)


def require_unique(df: DataFrame, key: str) -> None:
    """Raise ``DuplicateKeyError`` if a non-null key occurs more than once."""
    duplicate = find_duplicate_keys(df.where(isnotnull(key)), key).first()
    if duplicate:
        raise DuplicateKeyError(f"{key} {duplicate[key]!r} is on {duplicate.cnt} rows")


def find_outliers(df: DataFrame, column: str, p: float) -> DataFrame:
    """Return the rows strictly above the column's exact ``p`` percentile, in descending order."""
    return df.where(above_percentile(df, column, p)).orderBy(desc(column))


def find_orphan_keys(child_df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Return the distinct child keys missing from the parent. A null key is always an orphan."""
    return find_unmatched_groups(child_df.select(key).distinct(), parent_df, key)


def orphan_rows(child_df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Return the child rows whose key is non-null and missing from the parent."""
    non_null_df = child_df.where(isnotnull(key))
    return salted_join(
        non_null_df, distinct_keys(parent_df, key), key, "left_anti"
    ).select(*child_df.columns)


def find_total_mismatches(
    parent_df: DataFrame,
    child_df: DataFrame,
    key: str,
    total_column: str,
    value_column: str,
    sum_alias: str,
) -> DataFrame:
    """Return parent rows whose ``total_column`` differs from the sum of the child ``value_column``.

    Rows with a null key, a null total or no values to sum can't be reconciled and are excluded.
    """
    sums_df = (
        child_df.where(isnotnull(value_column))
        .groupBy(key)
        .agg(F.sum(value_column).alias(sum_alias))
    )
    joined_df = salted_join(parent_df.select(key, total_column), sums_df, key)
    return joined_df.where(col(total_column) != col(sum_alias))


def profile_relationship(
    parent_df: DataFrame, child_df: DataFrame, key: str
) -> DataFrame:
    """Summarize one-to-many referential integrity in one row, using per-key counts and no join."""
    combined_df = parent_df.select(key, lit(True).alias("is_parent")).unionByName(
        child_df.select(key, lit(False).alias("is_parent"))
    )
    per_key_df = combined_df.groupBy(key).agg(
        count_if("is_parent").alias("parents"),
        count_if(~col("is_parent")).alias("children"),
    )
    n_parents = col("parents")
    n_children = col("children")
    has_key = isnotnull(key)
    in_parent = has_key & (n_parents > 0)
    return per_key_df.agg(
        count_if(in_parent).alias("parent_keys"),
        count_if(in_parent & (n_parents > 1)).alias("repeated_parent_keys"),
        count_if(in_parent & (n_children == 0)).alias("childless_parent_keys"),
        sum_or_zero(n_children).alias("child_rows"),
        sum_or_zero(when(~has_key, n_children)).alias("null_key_rows"),
        sum_or_zero(when(has_key & (n_parents == 0), n_children)).alias("orphan_rows"),
        coalesce(F.max(when(in_parent, n_children)), lit(0)).alias("max_children"),
    )
