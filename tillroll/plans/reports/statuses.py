"""Compare accepted and rejected receipts, using exact status matches and no deduplication."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillroll.functions.numbers import mean_to_cents
from tillroll.model import ACCEPTED, REJECTED, STATUS_COLUMN
from tillroll.options import as_string_list
from tillroll.sources.warehouse import read_table

__all__ = ["avg_spend_by_status", "items_purchased_by_status"]

FINAL_STATUSES = (ACCEPTED, REJECTED)


def avg_spend_by_status(
    spark: SparkSession, data_dir: str, *, statuses: Sequence[str] = FINAL_STATUSES
) -> DataFrame:
    """Return the average spend for accepted and rejected receipts, rounded to cents."""
    totals = status_totals(read_table(spark, data_dir, "receipts"), statuses)
    return totals.select(STATUS_COLUMN, "average_spend")


def items_purchased_by_status(
    spark: SparkSession, data_dir: str, *, statuses: Sequence[str] = FINAL_STATUSES
) -> DataFrame:
    """Sum the header-level purchased item counts for accepted and rejected receipts."""
    totals = status_totals(read_table(spark, data_dir, "receipts"), statuses)
    return totals.select(STATUS_COLUMN, "total_num_purchased_items")


def status_totals(
    receipts: DataFrame, statuses: Sequence[str] = FINAL_STATUSES
) -> DataFrame:
    """Compute ``average_spend`` and ``total_num_purchased_items`` per listed status in the data."""
    filtered = receipts.where(col(STATUS_COLUMN).isin(as_string_list(statuses)))
    return filtered.groupBy(STATUS_COLUMN).agg(
        mean_to_cents("total_spent").alias("average_spend"),
        F.sum("purchased_item_count").alias("total_num_purchased_items"),
    )
