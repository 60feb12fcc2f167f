"""Approximate product reach, for rankings where exact distinct counts are too expensive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_estimate,
    hll_union_agg,
    xxhash64,
)

from tillroll.functions.dates import month_start
from tillroll.functions.sketches import distinct_sketch
from tillroll.operators.joins import salted_join
from tillroll.sources.warehouse import read_tables

__all__ = ["approx_monthly_barcode_receipts"]

# Up to this many headers per receipt id, join fan-out is cheaper than pre-aggregating both sides.
HEADER_FANOUT_THRESHOLD = 8


def approx_monthly_barcode_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct receipts and users per barcode and scan month.

    The standard error is under 1%, and small counts are nearly exact. Duplicates do not affect HLL
    sketches, so inputs are deduplicated only if a receipt id exceeds ``HEADER_FANOUT_THRESHOLD``.
    """
    receipts, items = read_tables(spark, data_dir, "receipts", "receipt_items")
    month = month_start("date_scanned").alias("scan_month")
    valid_receipts = receipts.dropna(subset=["receipt_id", "date_scanned"])
    headers = valid_receipts.select("receipt_id", month, "user_id")
    header_counts = headers.groupBy(xxhash64("receipt_id")).count()
    n_hot_keys = header_counts.where(col("count") > HEADER_FANOUT_THRESHOLD).count()
    estimate_reach = _sketch_before_join if n_hot_keys else _sketch_after_join
    return estimate_reach(headers, items.select("receipt_id", "barcode"))


def _sketch_after_join(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Sketch receipt and user ids right after the join, so the next shuffle moves only sketches."""
    # Tasks sort rows by the grouping columns, so a leading hash short-circuits most comparisons.
    group_hash = xxhash64("scan_month", "barcode").alias("group")
    return (
        salted_join(lines, headers, "receipt_id")
        .groupBy(group_hash, "scan_month", "barcode")
        .agg(
            hll_sketch_estimate(distinct_sketch("receipt_id")).alias("approx_receipts"),
            hll_sketch_estimate(distinct_sketch("user_id")).alias("approx_users"),
        )
        .drop("group")
    )


def _sketch_before_join(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Join distinct lines to one user sketch per receipt and month. Receipt counts are exact."""
    user_sketches = headers.groupBy("receipt_id", "scan_month").agg(
        distinct_sketch("user_id").alias("users")
    )
    return (
        salted_join(lines.distinct(), user_sketches, "receipt_id", keys_from=lines)
        .groupBy("scan_month", "barcode")
        .agg(
            count("*").alias("approx_receipts"),
            hll_sketch_estimate(hll_union_agg("users")).alias("approx_users"),
        )
    )
