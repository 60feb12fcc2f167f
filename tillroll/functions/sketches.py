"""Mergeable sketches for approximate distinct counts."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# 2^14 registers give a standard error of 0.8%. Small sets use sparse mode and are nearly exact.
HLL_LG_CONFIG_K = 14


def distinct_sketch(column: str) -> Column:
    """Aggregate a column's non-null values, of any type, into a HyperLogLog sketch.

    Values are hashed first because the sketch supports only a few types and ignores empty strings.
    """
    hash_expr = f"if(`{column}` IS NULL, NULL, xxhash64(`{column}`))"
    return expr(f"hll_sketch_agg({hash_expr}, {HLL_LG_CONFIG_K})")
