"""Exploratory queries on receipt headers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, isnull, lit, when

from tillroll.functions.dates import month_start
from tillroll.functions.numbers import mean_to_cents, ratio
from tillroll.model import ACCEPTED, FLAGGED, REJECTED, STATUS_COLUMN
from tillroll.operators.checks import find_duplicate_keys
from tillroll.operators.percentiles import exact_percentile
from tillroll.operators.ranking import ranking_order
from tillroll.operators.reshaping import unpivot_columns
from tillroll.plans.quality.missing_values import is_processed
from tillroll.plans.quality.outliers import MEASURES, OUTLIER_PERCENTILE
from tillroll.plans.reports.top_barcodes import in_previous_month
from tillroll.sources.warehouse import read_table

__all__ = [
    "previous_month_receipts",
    "refused_receipts",
    "processed_receipts_without_totals",
    "purchases_after_scan",
    "repeated_receipt_ids",
    "receipts_by_points",
    "exact_outlier_thresholds",
    "monthly_scan_volume",
    "monthly_acceptance_rate",
    "average_bonus_by_reason",
    "scan_delay_bands",
]


def previous_month_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return receipts scanned in the calendar month before the latest scan month."""
    receipts = read_table(spark, data_dir, "receipts")
    return receipts.where(in_previous_month(receipts, include_end=False))


def refused_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected or flagged receipts."""
    return read_table(spark, data_dir, "receipts").where(
        col(STATUS_COLUMN).isin(REJECTED, FLAGGED)
    )


def processed_receipts_without_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return processed receipts with a null spend or item count."""
    is_missing_totals = isnull("total_spent") | isnull("purchased_item_count")
    return read_table(spark, data_dir, "receipts").where(
        is_processed() & is_missing_totals
    )


def purchases_after_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return receipts with inconsistent dates, where the purchase is later than the scan."""
    return read_table(spark, data_dir, "receipts").where("purchase_date > date_scanned")


def repeated_receipt_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate receipt ids with their row counts."""
    return find_duplicate_keys(read_table(spark, data_dir, "receipts"), "receipt_id")


def receipts_by_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all receipts sorted by points earned, descending."""
    receipts = read_table(spark, data_dir, "receipts")
    points = receipts.select(
        "receipt_id", "user_id", STATUS_COLUMN, "total_spent", "points_earned"
    )
    return points.orderBy(*ranking_order("points_earned", "receipt_id"))


def exact_outlier_thresholds(
    spark: SparkSession, data_dir: str, *, p: float = OUTLIER_PERCENTILE
) -> DataFrame:
    """Compute the exact, interpolated spend and item count percentiles used by outlier checks."""
    receipts = read_table(spark, data_dir, "receipts")
    stats_by_measure = {
        measure: {
            "n_values": count(measure),
            "threshold": lit(exact_percentile(receipts, measure, p)).cast("double"),
        }
        for measure in MEASURES
    }
    return receipts.select(unpivot_columns("measure", stats_by_measure))


def monthly_scan_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate receipt count and spend by scan month; ``last_scan`` reveals partial months."""
    receipts = read_table(spark, data_dir, "receipts")
    return receipts.groupBy(month_start("date_scanned").alias("scan_month")).agg(
        count("*").alias("n_receipts"),
        F.sum("total_spent").alias("total_spend"),
        F.max("date_scanned").alias("last_scan"),
    )


def monthly_acceptance_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the acceptance rate of processed receipts by scan month."""
    n_processed = count_if(is_processed())
    n_accepted = count_if(col(STATUS_COLUMN) == ACCEPTED)
    receipts = read_table(spark, data_dir, "receipts")
    return receipts.groupBy(month_start("date_scanned").alias("scan_month")).agg(
        n_processed.alias("n_processed"),
        (n_processed - n_accepted).alias("n_not_accepted"),
        ratio(n_accepted, n_processed).alias("acceptance_rate"),
    )


def average_bonus_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average bonus points by reason, rounded to two decimal places."""
    receipts = read_table(spark, data_dir, "receipts")
    return receipts.groupBy("bonus_points_reason").agg(
        mean_to_cents("bonus_points_earned").alias("average_bonus")
    )


def scan_delay_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all receipts, and rejected or flagged ones, per purchase-to-scan delay bucket."""
    delay_days = datediff("date_scanned", "purchase_date")
    delay_bucket = (
        when(delay_days < 0, "before_purchase")
        .when(delay_days == 0, "same_day")
        .when(delay_days <= 14, "within_two_weeks")
        .when(delay_days > 14, "later")
        .otherwise("undated")
    )
    receipts = read_table(spark, data_dir, "receipts")
    return receipts.groupBy(delay_bucket.alias("delay")).agg(
        count("*").alias("n_receipts"),
        count_if(col(STATUS_COLUMN).isin(REJECTED, FLAGGED)).alias("n_refused"),
    )
