"""Detect placeholder barcodes and recover the correct product barcodes.

A barcode is valid if it is not null, empty or a placeholder.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
)

from tillroll.functions.barcodes import (
    PLACEHOLDER_BARCODES,
    is_product_barcode,
    normalize_numeric_barcode,
)
from tillroll.functions.text import cleaned, has_text
from tillroll.operators.choosing import get_mode_per_key
from tillroll.operators.graphs import resolve_chains
from tillroll.operators.joins import salted_join, with_match_flag, find_unmatched_groups
from tillroll.options import as_string_list
from tillroll.sources.warehouse import read_table, read_tables

__all__ = [
    "placeholder_barcodes",
    "detect_placeholder_barcodes",
    "repair_barcode_formats",
    "recover_item_barcodes",
    "barcode_correction_chains",
]

# Descriptions that point-of-sale systems print for unrecognized items.
UNKNOWN_MARKERS = ("item not found", "unknown product")


def placeholder_barcodes(
    spark: SparkSession,
    data_dir: str,
    *,
    placeholders: Sequence[str] = PLACEHOLDER_BARCODES,
) -> DataFrame:
    """Classify each line item's barcode so that rankings can exclude non-product items.

    ``barcode_status`` is the first matching status, in order: missing, placeholder, catalogued,
    uncatalogued.
    """
    items, brands = read_tables(spark, data_dir, "receipt_items", "brands")
    status = (
        when(isnull("barcode"), "missing")
        .when(col("barcode").isin(as_string_list(placeholders)), "placeholder")
        .when(col("catalogued"), "catalogued")
        .otherwise("uncatalogued")
    )
    flagged_items = with_match_flag(items, brands, "barcode", "catalogued")
    return flagged_items.select(*items.columns, status.alias("barcode_status"))


def detect_placeholder_barcodes(
    spark: SparkSession,
    data_dir: str,
    *,
    markers: Sequence[str] = UNKNOWN_MARKERS,
    threshold: float = 0.5,
    min_receipts: int = 5,
) -> DataFrame:
    """Detect placeholder barcodes using only item descriptions.

    A barcode qualifies if it appears on at least ``min_receipts`` receipts and the share of its
    items with a missing description or one matching ``markers`` exceeds ``threshold``. Case and
    whitespace are normalized before matching.
    """
    items = read_table(spark, data_dir, "receipt_items").where(isnotnull("barcode"))
    normalized_markers = [
        " ".join(marker.lower().split()) for marker in as_string_list(markers)
    ]
    return (
        items.withColumn("text", cleaned("description"))
        .groupBy("barcode")
        .agg(
            count("*").alias("n_items"),
            count_distinct("receipt_id").alias("n_receipts"),
            count_if(isnull("text")).alias("n_undescribed"),
            count_if(col("text").isin(normalized_markers)).alias("n_marked"),
        )
        .withColumn("unnamed_share", expr("(n_undescribed + n_marked) / n_items"))
        .where((col("unnamed_share") > threshold) & (col("n_receipts") >= min_receipts))
    )


def repair_barcode_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map unmatched barcodes to catalogue barcodes that differ only in padding or leading zeros.

    A repair is proposed only where exactly one catalogue barcode has the same significant digits.
    ``n_items`` is the number of line items that the repair would match to a brand.
    """
    items, brands = read_tables(spark, data_dir, "receipt_items", "brands")
    digits = normalize_numeric_barcode().alias("digits")
    unambiguous = (
        brands.groupBy(digits)
        .agg(
            F.min("barcode").alias("repaired_barcode"), F.max("barcode").alias("other")
        )
        .where("repaired_barcode = other")
        .drop("other")
    )
    barcode_counts = (
        items.where(is_product_barcode())
        .groupBy("barcode")
        .agg(count("*").alias("n_items"))
    )
    matched = salted_join(barcode_counts.select("*", digits), unambiguous, "digits")
    repairs = matched.where("barcode <> repaired_barcode")
    return repairs.select("barcode", "repaired_barcode", "n_items")


def recover_item_barcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the barcode of each item that lacks a valid one, where possible.

    A valid shopper correction takes precedence. The fallback is the barcode shared by more than
    half of the items that have a valid barcode and the same cleaned description.
    """
    items = read_table(spark, data_dir, "receipt_items")
    # An empty join key matches nothing. With a nullable key, Spark would evaluate the cleaning
    # expression a second time for the null check.
    text = coalesce(cleaned("description"), lit("")).alias("text")
    reference_items = items.where(
        is_product_barcode() & has_text("description")
    ).select(text, "barcode")
    majority_barcodes = (
        get_mode_per_key(reference_items, "text", "barcode")
        .where(col("n_votes") * 2 > col("n_rows"))
        .select("text", col("barcode").alias("by_description"))
    )
    item_columns = ("receipt_id", "partner_item_id", "barcode", "description")
    shopper_barcode = when(
        is_product_barcode("user_flagged_barcode"), col("user_flagged_barcode")
    )
    invalid_items = items.where(~is_product_barcode()).select(
        *item_columns, shopper_barcode.alias("by_shopper"), text
    )
    source = (
        when(isnotnull("by_shopper"), "shopper")
        .when(isnotnull("by_description"), "description")
        .otherwise("none")
    )
    return salted_join(invalid_items, majority_barcodes, "text", "left").select(
        *item_columns,
        coalesce("by_shopper", "by_description").alias("recovered_barcode"),
        source.alias("recovered_from"),
    )


def barcode_correction_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transitively resolve shopper corrections of uncatalogued barcodes.

    Each barcode maps to the valid correction that shoppers entered most often. ``outcome``
    indicates whether the chain ends at a ``catalogued`` or ``uncatalogued`` barcode, or in a
    cycle (``loop``).
    """
    items, brands = read_tables(spark, data_dir, "receipt_items", "brands")
    correction_column = "user_flagged_barcode"
    corrected = items.where(
        is_product_barcode()
        & is_product_barcode(correction_column)
        & (col("barcode") != col(correction_column))
    )
    corrections = find_unmatched_groups(
        get_mode_per_key(corrected, "barcode", correction_column), brands, "barcode"
    )
    chains = resolve_chains(
        corrections.selectExpr("barcode AS node", f"{correction_column} AS next")
    )

    flagged_chains = with_match_flag(
        chains, brands.selectExpr("barcode AS last"), "last", "catalogued"
    )
    outcome = (
        when(isnull("last"), "loop")
        .when(col("catalogued"), "catalogued")
        .otherwise("uncatalogued")
    )
    return flagged_chains.withColumn("outcome", outcome).selectExpr(
        "node AS barcode", "last AS final_barcode", "n_steps", "outcome"
    )
