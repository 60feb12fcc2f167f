"""Completeness checks. Only nulls count as missing; empty strings, zero and false do not."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull

from tillroll.model import BRANDS, STATUS_COLUMN, USERS, PENDING_STATUSES
from tillroll.operators import checks
from tillroll.operators.joins import with_match_flag
from tillroll.sources.warehouse import read_table, read_tables

__all__ = [
    "users_null_profile",
    "missing_values_by_account",
    "brands_null_profile",
    "category_code_null_rate",
    "receipts_completeness",
    "missing_totals_by_status",
    "items_missing_barcode",
    "empty_items",
]

PROFILED_USER_COLUMNS = ("user_id", "active", "created_date", "role", "sign_up_source")
PRODUCT_AND_PRICE_COLUMNS = ("barcode", "description", "final_price", "item_price")


def users_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and non-null values in the main columns of the users table."""
    return checks.profile_nulls(
        read_table(spark, data_dir, "users"), PROFILED_USER_COLUMNS
    )


def missing_values_by_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in users by row and by account, to show if they are concentrated in one user."""
    profile = checks.profile_nulls_by_key(
        read_table(spark, data_dir, "users"), "user_id", USERS.columns[1:]
    )
    return profile.selectExpr(
        "column_name",
        "missing_rows",
        "keys_affected AS accounts_affected",
        "keys_without_value AS accounts_without_value",
        "top_key AS top_user_id",
        "top_key_rows AS top_user_rows",
    )


def brands_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and non-null values in every column of the brands table."""
    return checks.profile_nulls(read_table(spark, data_dir, "brands"), BRANDS.columns)


def category_code_null_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction (0 to 1) of catalogue entries with a null category code."""
    return checks.null_rate(read_table(spark, data_dir, "brands"), "category_code")


def receipts_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether receipts have unique ids and a status, and processed receipts have totals."""
    rules = {
        "missing_count": is_processed() & isnull("purchased_item_count"),
        "missing_status": isnull(STATUS_COLUMN),
        "missing_total_spent": is_processed() & isnull("total_spent"),
    }
    counts = checks.profile_completeness(
        read_table(spark, data_dir, "receipts"), "receipt_id", rules
    )
    return counts.withColumnRenamed("distinct_keys", "num_receipts")


def missing_totals_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count receipts missing totals or line items by status, to show whether that is expected."""
    receipts, items = read_tables(spark, data_dir, "receipts", "receipt_items")
    headers = receipts.select(
        "receipt_id", STATUS_COLUMN, "purchased_item_count", "total_spent"
    )
    return (
        with_match_flag(headers, items, "receipt_id", "has_items")
        .groupBy(STATUS_COLUMN)
        .agg(
            count("*").alias("n_receipts"),
            count_if(isnull("purchased_item_count")).alias("missing_count"),
            count_if(isnull("total_spent")).alias("missing_total_spent"),
            count_if(~col("has_items")).alias("without_items"),
        )
    )


def items_missing_barcode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count line items with a null barcode."""
    items = read_table(spark, data_dir, "receipt_items")
    return checks.profile_nulls(items, ["barcode"]).select("missing_barcode")


def empty_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line items whose product and price columns are all null."""
    return read_table(spark, data_dir, "receipt_items").where(
        checks.all_null(PRODUCT_AND_PRICE_COLUMNS)
    )


def is_processed() -> Column:
    """Return a predicate for non-pending receipts, which should have totals (null if no status)."""
    return ~col(STATUS_COLUMN).isin(*PENDING_STATUSES)
