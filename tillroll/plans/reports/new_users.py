"""Purchase reports for users who signed up recently.

A user record is new if it was created within ``months`` calendar months of the latest sign-up.
Duplicate users, receipts and catalogue entries inflate spend as they would in a plain join. This
fan-out is computed from row counts without materializing it, and ``dedupe=True`` excludes it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    isnotnull,
    lit,
)

from tillroll.functions.dates import latest, month_start, months_before
from tillroll.model import MONEY_TOTAL
from tillroll.operators.choosing import deduplicate_by_max
from tillroll.operators.joins import salted_join, distinct_keys, repeat_rows
from tillroll.operators.ranking import top_k
from tillroll.plans.cleansing.duplicates import get_earliest_signups
from tillroll.plans.cleansing.item_brands import resolve_brands
from tillroll.plans.reports.top_barcodes import (
    top_k_with_brands,
    count_receipts_per_barcode,
)
from tillroll.sources.warehouse import read_table, read_tables

__all__ = [
    "recent_signups",
    "new_user_receipts",
    "top_brand_spend_new_users",
    "top_brand_transactions_new_users",
    "new_user_brand_leaders",
    "new_user_spend_inflation",
    "signup_cohort_spend",
]

NEW_USER_MONTHS = 6
_ALL_TABLES = ("users", "brands", "receipts", "receipt_items")


def recent_signups(
    spark: SparkSession, data_dir: str, *, months: int = NEW_USER_MONTHS
) -> DataFrame:
    """Return new user records, including duplicates."""
    return new_users(read_table(spark, data_dir, "users"), months)


def new_user_receipts(
    spark: SparkSession,
    data_dir: str,
    *,
    months: int = NEW_USER_MONTHS,
    dedupe: bool = False,
) -> DataFrame:
    """Return new users' receipts once per matching new user record, or once with ``dedupe``."""
    users, receipts = read_tables(spark, data_dir, "users", "receipts")
    matched_receipts = get_new_user_receipts(users, receipts, months)
    result = matched_receipts if dedupe else repeat_rows(matched_receipts, "user_rows")
    return result.select("receipt_id", "user_id")


def top_brand_spend_new_users(
    spark: SparkSession,
    data_dir: str,
    *,
    months: int = NEW_USER_MONTHS,
    k: int = 1,
    dedupe: bool = False,
) -> DataFrame:
    """Return the top ``k`` barcodes by new user spend, with brand labels."""
    users, brands, receipts, items = read_tables(spark, data_dir, *_ALL_TABLES)
    spend = aggregate_spend_per_barcode(users, brands, receipts, items, months).select(
        "barcode",
        "description",
        col("true_spend" if dedupe else "joined_spend").alias("spend"),
    )
    return top_k_with_brands(spend, brands, "spend", k).selectExpr(
        "brand_id", "name AS brand_name", "description", "spend AS total_spend"
    )


def top_brand_transactions_new_users(
    spark: SparkSession, data_dir: str, *, months: int = NEW_USER_MONTHS, k: int = 5
) -> DataFrame:
    """Return the top ``k`` barcodes by new user receipt count, with brand labels."""
    users, brands, receipts, items = read_tables(spark, data_dir, *_ALL_TABLES)
    counts = count_receipts_per_barcode(
        get_new_user_receipts(users, receipts, months), items
    )
    return top_k_with_brands(counts, brands, "n_receipts", k).selectExpr(
        "brand_id", "name", "category", "description", "n_receipts AS transaction_count"
    )


def new_user_brand_leaders(
    spark: SparkSession,
    data_dir: str,
    *,
    months: int = NEW_USER_MONTHS,
    k: int = 5,
    by: str = "total_spend",
) -> DataFrame:
    """Return the top ``k`` brands (not barcodes) among new users, without fan-out from duplicates.

    Most top barcodes are not in the catalogue, so brand resolution falls back to the item
    description. ``by`` is ``total_spend`` or ``transaction_count``.
    """
    users, brands, receipts, items, brand_dictionary = read_tables(
        spark, data_dir, *_ALL_TABLES, "brand_dictionary"
    )
    receipt_ids = distinct_keys(
        get_new_user_receipts(users, receipts, months), "receipt_id"
    )
    lines = items.select("receipt_id", "barcode", "description", "final_price")
    new_user_lines = salted_join(lines, receipt_ids, "receipt_id", "left_semi")
    totals = (
        resolve_brands(new_user_lines, brands, brand_dictionary, keys_from=lines)
        .where(isnotnull("resolved_brand"))
        .groupBy(col("resolved_brand").alias("brand"))
        .agg(
            F.sum("final_price").alias("total_spend"),
            count_distinct("receipt_id").alias("transaction_count"),
        )
    )
    return top_k(totals, by, k, "brand")


def new_user_spend_inflation(
    spark: SparkSession, data_dir: str, *, months: int = NEW_USER_MONTHS
) -> DataFrame:
    """Compare new users' actual spend per barcode with the spend inflated by join fan-out."""
    users, brands, receipts, items = read_tables(spark, data_dir, *_ALL_TABLES)
    return aggregate_spend_per_barcode(users, brands, receipts, items, months).drop(
        "description"
    )


def signup_cohort_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate active users, receipts and spend by sign-up month and scan month.

    Users are deduplicated to their earliest sign-up, and receipts to their latest version.
    """
    users, receipts = read_tables(spark, data_dir, "users", "receipts")
    signups = get_earliest_signups(users).select(
        "user_id", month_start("user_created").alias("signup_month")
    )
    order_by = ["modify_date", "date_scanned", "total_spent", "user_id"]
    versions = receipts.where(isnotnull("receipt_id")).select("receipt_id", *order_by)
    scans = deduplicate_by_max(versions, "receipt_id", order_by).where(
        isnotnull("date_scanned")
    )

    # Pre-aggregate to one row per user and month so that high-volume users don't skew the join.
    activity = scans.groupBy(
        "user_id", month_start("date_scanned").alias("scan_month")
    ).agg(count("*").alias("n_receipts"), F.sum("total_spent").alias("spend"))
    cohort_activity = (
        activity.join(signups, "user_id")
        .groupBy("signup_month", "scan_month")
        .agg(
            count("*").alias("scanning_users"),
            F.sum("n_receipts").alias("n_receipts"),
            F.sum("spend").cast(MONEY_TOTAL).alias("total_spend"),
        )
    )
    # Safe to broadcast: there is only one row per calendar month.
    cohort_sizes = broadcast(
        signups.groupBy("signup_month").agg(count("*").alias("cohort_users"))
    )
    return cohort_activity.join(cohort_sizes, "signup_month").select(
        "signup_month",
        "scan_month",
        "cohort_users",
        "scanning_users",
        "n_receipts",
        "total_spend",
    )


def new_users(users: DataFrame, months: int = NEW_USER_MONTHS) -> DataFrame:
    """Return user records created at most ``months`` calendar months before the latest sign-up."""
    cutoff = months_before(latest(users, "created_date"), months)
    return users.where(col("created_date") >= cutoff)


def get_new_user_receipts(
    users: DataFrame, receipts: DataFrame, months: int = NEW_USER_MONTHS
) -> DataFrame:
    """Return new users' receipt rows once each; ``user_rows`` counts matching new user records."""
    counts = (
        new_users(users, months).groupBy("user_id").agg(count("*").alias("user_rows"))
    )
    return salted_join(receipts.select("receipt_id", "user_id"), counts, "user_id")


def aggregate_spend_per_barcode(
    users: DataFrame,
    brands: DataFrame,
    receipts: DataFrame,
    items: DataFrame,
    months: int = NEW_USER_MONTHS,
) -> DataFrame:
    """Aggregate new user items by barcode: description, count, spend with and without fan-out."""
    weights = (
        get_new_user_receipts(users, receipts, months)
        .groupBy("receipt_id")
        .agg(F.sum("user_rows").alias("weight"))
    )
    lines = items.select("receipt_id", "barcode", "description", "final_price")
    spend = (
        salted_join(lines, weights, "receipt_id")
        .groupBy("barcode")
        .agg(
            F.max("description").alias("description"),
            count("*").alias("n_items"),
            F.sum("final_price").alias("true_spend"),
            F.sum(col("final_price") * col("weight")).alias("weighted_spend"),
        )
    )
    catalogue_counts = brands.groupBy("barcode").agg(count("*").alias("n_entries"))
    joined_spend = col("weighted_spend") * coalesce("n_entries", lit(1))
    return spend.join(catalogue_counts, "barcode", "left").select(
        "barcode",
        "description",
        "n_items",
        "true_spend",
        joined_spend.cast(MONEY_TOTAL).alias("joined_spend"),
    )
