"""Duplicate detection for users, barcodes, purchases and uploaded files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    isnull,
    length,
    lit,
    sha2,
    struct,
    xxhash64,
)

from tillroll.operators import checks
from tillroll.operators.joins import salted_join
from tillroll.sources.scratch import materialize
from tillroll.sources.warehouse import read_table, read_tables

__all__ = [
    "users_duplicate_rate",
    "user_duplicate_conflicts",
    "duplicate_barcodes",
    "duplicate_barcode_rows",
    "duplicate_receipt_scans",
    "duplicate_uploads",
]

BASKET_COLUMNS = ("barcode", "description", "final_price", "quantity_purchased")


def users_duplicate_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of user ids that have duplicate rows with the same sign-up time."""
    return checks.duplicate_rate(
        read_table(spark, data_dir, "users"), "user_id", ["created_date"]
    )


def user_duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each duplicated user's rows are identical and which columns conflict."""
    return checks.find_duplicate_conflicts(
        read_table(spark, data_dir, "users"), "user_id"
    )


def duplicate_barcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return barcodes with more than one catalogue entry. Nulls are grouped as one barcode."""
    return checks.find_duplicate_keys(read_table(spark, data_dir, "brands"), "barcode")


def duplicate_barcode_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full catalogue rows that share a barcode."""
    return checks.find_duplicate_rows(read_table(spark, data_dir, "brands"), "barcode")


def duplicate_receipt_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find purchases scanned under multiple receipt ids, matching on date, total and line items."""
    receipts, items = read_tables(spark, data_dir, "receipts", "receipt_items")
    required_columns = ["receipt_id", "purchase_date", "total_spent"]
    headers = receipts.select(*required_columns, "user_id").dropna(
        subset=required_columns
    )
    purchases = (
        salted_join(headers, _fingerprint_baskets(items), "receipt_id")
        .groupBy("purchase_date", "total_spent", "n_items", "fingerprint")
        .agg(
            F.min("receipt_id").alias("first_receipt_id"),
            count_distinct("receipt_id").alias("n_receipts"),
            count_distinct("user_id").alias("n_users"),
        )
    )
    return purchases.where(col("n_receipts") > 1).select(
        "first_receipt_id",
        "purchase_date",
        "total_spent",
        "n_receipts",
        "n_users",
        "n_items",
    )


def duplicate_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find export files that are byte-identical to an earlier upload and so load duplicate rows.

    The original is the first upload of that content to the same export. Empty files are ignored.
    """
    uploads = read_table(spark, data_dir, "staged_files").where(length("payload") > 0)
    content_key = concat(sha2("payload", 256), "export_name").alias("content")
    files = materialize(
        uploads.select("export_name", "file_name", "staged_at", content_key), "digests"
    )
    earliest_file_name = F.min(struct("staged_at", "file_name"))["file_name"]
    originals = files.groupBy("content").agg(
        earliest_file_name.alias("original_file_name")
    )
    duplicates = salted_join(files, originals, "content").where(
        "file_name <> original_file_name"
    )
    return duplicates.select("export_name", "file_name", "original_file_name")


def _fingerprint_baskets(items: DataFrame) -> DataFrame:
    """Compute ``n_items`` and a 128-bit ``fingerprint`` of each receipt's multiset of line items.

    The fingerprint is a sum of line hashes, so it is order-independent and sensitive to duplicates.
    It also supports partial aggregation, which avoids collecting a receipt's items in one task.
    """
    # Spark's hashes skip nulls, so the null pattern is hashed along with the values.
    hash_inputs = [*BASKET_COLUMNS, *map(isnull, BASKET_COLUMNS)]
    hash_sums = (
        F.sum(xxhash64(lit(seed), *hash_inputs).cast("decimal(20,0)"))
        for seed in (1, 2)
    )
    return items.groupBy("receipt_id").agg(
        count("*").alias("n_items"), concat_ws(":", *hash_sums).alias("fingerprint")
    )
