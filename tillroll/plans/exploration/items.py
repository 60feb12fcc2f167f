"""Drill-downs into line items and the catalogue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, isnotnull, isnull

from tillroll.functions.numbers import mean_to_cents
from tillroll.model import RECEIPT_ITEMS, STATUS_COLUMN
from tillroll.operators import checks
from tillroll.operators.choosing import deduplicate_by_max
from tillroll.operators.joins import salted_join, distinct_keys
from tillroll.plans.quality.outliers import OUTLIER_PERCENTILE
from tillroll.plans.reports.top_barcodes import in_latest_month
from tillroll.sources.warehouse import read_table, read_tables

__all__ = [
    "all_line_items",
    "line_discounts",
    "described_items_without_barcode",
    "line_price_outliers",
    "recent_month_items",
    "items_with_brand_names",
    "items_without_receipt",
    "items_with_shared_barcode",
    "spend_by_status_and_category",
    "items_null_profile",
    "shopper_correction_counts",
    "receipt_line_totals",
    "barcode_reach",
    "average_price_by_barcode",
    "category_code_pairs",
]

ITEM_COLUMNS = ("receipt_id", "barcode", "description", "final_price")


def all_line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all line items with all columns."""
    return read_table(spark, data_dir, "receipt_items")


def line_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the list price, paid price and discount for each line item."""
    return read_table(spark, data_dir, "receipt_items").selectExpr(
        "receipt_id",
        "barcode",
        "item_price AS listed",
        "final_price AS paid",
        "item_price - final_price AS discount",
    )


def described_items_without_barcode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line items with a null barcode and a non-null description."""
    items = read_table(spark, data_dir, "receipt_items")
    return items.where(isnull("barcode") & isnotnull("description"))


def line_price_outliers(
    spark: SparkSession, data_dir: str, *, p: float = OUTLIER_PERCENTILE
) -> DataFrame:
    """Return line items whose final price exceeds the exact percentile ``p``, highest first.

    The default is the 99th percentile.
    """
    return checks.find_outliers(
        read_table(spark, data_dir, "receipt_items"), "final_price", p
    )


def recent_month_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line items in the latest month's ranking, once per distinct receipt scan date."""
    receipts, items = read_tables(spark, data_dir, "receipts", "receipt_items")
    scans = receipts.where(in_latest_month(receipts)).select(
        "receipt_id", "date_scanned"
    )
    return salted_join(items.select(*ITEM_COLUMNS), scans.distinct(), "receipt_id")


def items_with_brand_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each line item to every distinct catalogue brand name for its barcode."""
    items, brands = read_tables(spark, data_dir, "receipt_items", "brands")
    names = brands.selectExpr("barcode", "name AS brand_name").dropna().distinct()
    with_brand = salted_join(items.select(*ITEM_COLUMNS), names, "barcode", "left")
    return with_brand.select(*ITEM_COLUMNS, "brand_name")


def items_without_receipt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orphan items (null or unmatched receipt id), which date-based reports cannot count."""
    receipts, items = read_tables(spark, data_dir, "receipts", "receipt_items")
    return salted_join(
        items, distinct_keys(receipts, "receipt_id"), "receipt_id", "left_anti"
    )


def items_with_shared_barcode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return items whose barcode has multiple catalogue entries, making the brand ambiguous."""
    items, brands = read_tables(spark, data_dir, "receipt_items", "brands")
    shared_barcodes = checks.find_duplicate_keys(brands, "barcode").select("barcode")
    ambiguous_items = salted_join(
        items.select(*ITEM_COLUMNS), shared_barcodes, "barcode", "left_semi"
    )
    return ambiguous_items.select(*ITEM_COLUMNS)


def spend_by_status_and_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate item count and spend by latest receipt status and maximum category per barcode."""
    receipts, items, brands = read_tables(
        spark, data_dir, "receipts", "receipt_items", "brands"
    )
    receipt_versions = receipts.select("receipt_id", "modify_date", STATUS_COLUMN)
    statuses = deduplicate_by_max(receipt_versions, "receipt_id", ["modify_date"]).drop(
        "modify_date"
    )
    categories = brands.groupBy("barcode").agg(F.max("category").alias("category"))
    line_items = items.select("receipt_id", "barcode", "final_price")
    with_status = salted_join(line_items, statuses, "receipt_id").drop("receipt_id")
    return (
        salted_join(with_status, categories, "barcode", "left", keys_from=line_items)
        .groupBy(STATUS_COLUMN, "category")
        .agg(count("*").alias("n_items"), F.sum("final_price").alias("total_spend"))
    )


def items_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and non-null values in each line item column."""
    return checks.profile_nulls(
        read_table(spark, data_dir, "receipt_items"), RECEIPT_ITEMS.columns
    )


def shopper_correction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count line items where the shopper entered a different barcode, price or quantity."""
    return read_table(spark, data_dir, "receipt_items").selectExpr(
        "count(*) AS n_items",
        "count_if(user_flagged_barcode <> barcode) AS changed_barcode",
        "count_if(user_flagged_price <> final_price) AS changed_price",
        "count_if(user_flagged_quantity <> quantity_purchased) AS changed_quantity",
    )


def receipt_line_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum line item spend and quantity per receipt. A total is null if all its inputs are null."""
    items = read_table(spark, data_dir, "receipt_items")
    return items.groupBy("receipt_id").agg(
        F.sum("final_price").alias("item_spend"),
        F.sum("quantity_purchased").alias("item_count"),
    )


def barcode_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact, all-time distinct counts of receipts and descriptions per barcode."""
    items = read_table(spark, data_dir, "receipt_items")
    return items.groupBy("barcode").agg(
        count_distinct("receipt_id").alias("n_receipts"),
        count_distinct("description").alias("n_descriptions"),
    )


def average_price_by_barcode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average list price per barcode, rounded to cents."""
    items = read_table(spark, data_dir, "receipt_items")
    return items.groupBy("barcode").agg(
        mean_to_cents("item_price").alias("average_price")
    )


def category_code_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalogue's distinct (category, code) pairs to help identify conflicting codes."""
    return (
        read_table(spark, data_dir, "brands")
        .select("category", "category_code")
        .distinct()
    )
