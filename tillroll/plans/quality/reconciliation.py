"""Reconciliation of receipt header totals against line items.

Comparisons are exact, to the cent. Duplicate header rows are each compared with the same sum.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, when

from tillroll.operators import checks
from tillroll.operators.joins import salted_join
from tillroll.sources.warehouse import read_tables

__all__ = [
    "spend_reconciliation",
    "count_reconciliation",
    "spend_reconciliation_whole_units",
]


def spend_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return receipts whose total spend differs from the sum of their line item prices."""
    receipts, items = read_tables(spark, data_dir, "receipts", "receipt_items")
    return checks.find_total_mismatches(
        receipts, items, "receipt_id", "total_spent", "final_price", "all_spent"
    )


def count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return receipts whose item count differs from the sum of their line item quantities."""
    receipts, items = read_tables(spark, data_dir, "receipts", "receipt_items")
    return checks.find_total_mismatches(
        receipts,
        items,
        "receipt_id",
        "purchased_item_count",
        "quantity_purchased",
        "total_counts",
    )


def spend_reconciliation_whole_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare spend mismatches before and after rounding amounts to whole currency units.

    ``mismatch`` is ``cents_only`` if rounding hides it, ``rounding_only`` if rounding causes it,
    and ``both`` if it occurs with and without rounding.
    """
    receipts, items = read_tables(spark, data_dir, "receipts", "receipt_items")
    item_totals = (
        items.where(isnotnull("final_price"))
        .groupBy("receipt_id")
        .agg(
            F.sum("final_price").alias("all_spent"),
            F.sum(_round_to_whole_units("final_price")).alias("whole_sum"),
        )
    )
    headers = receipts.select("receipt_id", "total_spent").dropna()
    comparison = salted_join(headers, item_totals, "receipt_id").select(
        "receipt_id",
        "total_spent",
        "all_spent",
        _round_to_whole_units("total_spent").alias("whole_total"),
        "whole_sum",
    )
    exact_differs = col("total_spent") != col("all_spent")
    rounded_differs = col("whole_total") != col("whole_sum")
    mismatch = (
        when(~rounded_differs, "cents_only")
        .when(~exact_differs, "rounding_only")
        .otherwise("both")
    )
    return comparison.where(exact_differs | rounded_differs).withColumn(
        "mismatch", mismatch
    )


def _round_to_whole_units(column: str) -> Column:
    return F.round(column).cast("bigint")
