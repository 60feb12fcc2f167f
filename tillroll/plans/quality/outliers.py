"""Outlier detection for receipt item count and spend, over all rows regardless of status."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    date_format,
    explode,
    lit,
    percentile_approx,
    when,
)

from tillroll.concurrency import run_concurrently
from tillroll.functions.dates import month_start
from tillroll.model import MONEY_TOTAL, STATUS_COLUMN
from tillroll.operators import checks
from tillroll.operators.percentiles import above_percentile
from tillroll.operators.reshaping import unpivot_columns
from tillroll.sources.warehouse import read_table

__all__ = [
    "item_count_outliers",
    "spend_outliers",
    "outlier_agreement",
    "approx_outlier_thresholds",
]

OUTLIER_PERCENTILE = 0.99
MEASURES = ("total_spent", "purchased_item_count")


def item_count_outliers(
    spark: SparkSession, data_dir: str, *, p: float = OUTLIER_PERCENTILE
) -> DataFrame:
    """Return receipts whose item count exceeds the exact percentile ``p``, largest first."""
    return checks.find_outliers(
        read_table(spark, data_dir, "receipts"), "purchased_item_count", p
    )


def spend_outliers(
    spark: SparkSession, data_dir: str, *, p: float = OUTLIER_PERCENTILE
) -> DataFrame:
    """Return receipts whose total spend exceeds the exact percentile ``p``, largest first."""
    return checks.find_outliers(
        read_table(spark, data_dir, "receipts"), "total_spent", p
    )


def outlier_agreement(
    spark: SparkSession, data_dir: str, *, p: float = OUTLIER_PERCENTILE
) -> DataFrame:
    """Count receipts that are outliers in item count, spend or both, grouped by status."""
    receipts = read_table(spark, data_dir, "receipts")
    spend_flag, count_flag = run_concurrently(
        spark, partial(above_percentile, receipts, p=p), MEASURES
    )
    flags = receipts.select(
        count_flag.alias("count_outlier"),
        spend_flag.alias("spend_outlier"),
        STATUS_COLUMN,
    )
    outliers = flags.where("count_outlier OR spend_outlier")
    return outliers.groupBy(*flags.columns).agg(count("*").alias("n_receipts"))


def approx_outlier_thresholds(
    spark: SparkSession,
    data_dir: str,
    *,
    p: float = OUTLIER_PERCENTILE,
    accuracy: int = 5000
) -> DataFrame:
    """Estimate outlier thresholds for spend and item count, overall and per scan month.

    Each threshold is an observed value with a rank error of at most ``n_values / accuracy``.
    ``n_above`` is the exact number of values above it.
    """
    measures = {name: {"value": col(name).cast(MONEY_TOTAL)} for name in MEASURES}
    month = date_format(month_start("date_scanned"), "yyyy-MM")
    values = (
        read_table(spark, data_dir, "receipts")
        .select(*MEASURES, explode(array(lit("all"), month)).alias("period"))
        .select("period", unpivot_columns("measure", measures))
        .dropna()
    )
    # The sketch uses doubles, so the second pass compares as doubles to recover the exact decimal.
    double_value = col("value").cast("double")
    estimates = values.groupBy("period", "measure").agg(
        percentile_approx(double_value, p, accuracy).alias("estimate")
    )
    is_above = double_value > col("estimate")
    return (
        # Safe to broadcast: there are only two estimates per calendar month.
        values.join(broadcast(estimates), ["period", "measure"])
        .groupBy("period", "measure")
        .agg(
            count("*").alias("n_values"),
            F.max(when(~is_above, col("value"))).alias("threshold"),
            count_if(is_above).alias("n_above"),
        )
    )
