"""Reshape results into long format, with one labeled row per table, check or cause."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, lit, struct


def union_with_label(label_col: str, dfs: Mapping[str | int, DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, prepending each one's key as ``label_col``."""
    labeled_dfs = (
        df.select(lit(label).alias(label_col), "*") for label, df in dfs.items()
    )
    return reduce(DataFrame.unionByName, labeled_dfs)


def unpivot_columns(
    label_col: str, columns_by_label: Mapping[str, Mapping[str, Column]]
) -> Column:
    """Return a generator column that emits one row per label: the label, then its named values."""
    structs = (
        struct(
            lit(label).alias(label_col),
            *(column.alias(name) for name, column in columns.items())
        )
        for label, columns in columns_by_label.items()
    )
    return inline(array(*structs))
