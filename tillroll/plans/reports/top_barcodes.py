"""Monthly rankings of the most scanned products.

Rankings use the exact barcode, with brand attributes joined afterwards. Items without a barcode
form one group, and receipts of all statuses are included.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, broadcast, col, count_distinct

from tillroll.functions.dates import latest_scan_month, month_start
from tillroll.operators.joins import salted_join, distinct_keys, filter_by_key_range
from tillroll.operators.ranking import ranking_order, top_k_with_previous_month, top_k
from tillroll.plans.cleansing.item_brands import resolve_brands
from tillroll.sources.warehouse import read_tables

__all__ = [
    "top_brands_recent_month",
    "top_brands_previous_month",
    "brand_rank_change",
    "monthly_brand_leaders",
]

BRAND_COLUMNS = ("brand_id", "name", "category")


def top_brands_recent_month(
    spark: SparkSession, data_dir: str, *, k: int = 5
) -> DataFrame:
    """Return the latest month's top ``k`` barcodes by receipt count, with brand attributes."""
    receipts, items, brands = read_tables(
        spark, data_dir, "receipts", "receipt_items", "brands"
    )
    return _get_top_scanned_barcodes(
        receipts.where(in_latest_month(receipts)), items, brands, k
    )


def top_brands_previous_month(
    spark: SparkSession, data_dir: str, *, k: int = 7, include_end: bool = True
) -> DataFrame:
    """Return the previous month's top ``k`` barcodes by receipt count, with brand attributes.

    ``k`` defaults to 7 so that five rows remain after excluding the two placeholders. The period
    includes the first day of the latest month; pass ``include_end=False`` to exclude it.
    """
    receipts, items, brands = read_tables(
        spark, data_dir, "receipts", "receipt_items", "brands"
    )
    return _get_top_scanned_barcodes(
        receipts.where(in_previous_month(receipts, include_end)), items, brands, k
    )


def brand_rank_change(spark: SparkSession, data_dir: str, *, k: int = 5) -> DataFrame:
    """Compare the latest month's top barcodes with their ranks in the previous calendar month.

    A positive ``rank_change`` is an improvement. Barcodes new this month have null previous values.
    """
    receipts, items = read_tables(spark, data_dir, "receipts", "receipt_items")
    latest_month = latest_scan_month(receipts)
    recent_receipts = receipts.where(
        col("date_scanned") >= add_months(latest_month, -1)
    )
    items = filter_by_key_range(items, recent_receipts, "receipt_id")
    counts = count_receipts_per_month(recent_receipts, items, "barcode")
    top_barcodes = top_k_with_previous_month(counts, "barcode", "receipts_scanned", k)
    return top_barcodes.where(col("scan_month") == latest_month).selectExpr(
        "barcode",
        "receipts_scanned AS recent_receipts",
        "rank AS recent_rank",
        "previous_measure AS previous_receipts",
        "previous_rank",
        "previous_rank - rank AS rank_change",
    )


def monthly_brand_leaders(
    spark: SparkSession, data_dir: str, *, k: int = 5
) -> DataFrame:
    """Return each month's top ``k`` brands by receipt count, with their previous month's rank.

    This ranks resolved brands rather than barcodes. An item's brand comes from the catalogue,
    falling back to its description. Items with no resolved brand are excluded.
    """
    receipts, items, brands, brand_dictionary = read_tables(
        spark, data_dir, "receipts", "receipt_items", "brands", "brand_dictionary"
    )
    line_items = items.select("receipt_id", "barcode", "description")
    resolved = resolve_brands(line_items, brands, brand_dictionary)
    branded = resolved.select(
        "receipt_id", col("resolved_brand").alias("brand")
    ).dropna()
    counts = count_receipts_per_month(
        receipts, branded, "brand", keys_from=items.select("receipt_id")
    )
    return top_k_with_previous_month(counts, "brand", "receipts_scanned", k).selectExpr(
        "scan_month", "brand", "receipts_scanned", "rank AS brand_rank", "previous_rank"
    )


def in_latest_month(receipts: DataFrame) -> Column:
    """Build a predicate matching receipts in the latest scan month."""
    return col("date_scanned") >= latest_scan_month(receipts)


def in_previous_month(receipts: DataFrame, include_end: bool = True) -> Column:
    """Build a predicate for the previous scan month, plus the following day if ``include_end``."""
    scan_date = col("date_scanned")
    end = latest_scan_month(receipts)
    return (scan_date >= add_months(end, -1)) & (
        scan_date <= end if include_end else scan_date < end
    )


def count_receipts_per_barcode(receipts: DataFrame, items: DataFrame) -> DataFrame:
    """Return the distinct receipt count (``n_receipts``) and max description for each barcode."""
    line_items = items.select("receipt_id", "barcode", "description")
    matched = salted_join(
        line_items, distinct_keys(receipts, "receipt_id"), "receipt_id", "left_semi"
    )
    return matched.groupBy("barcode").agg(
        F.max("description").alias("description"),
        count_distinct("receipt_id").alias("n_receipts"),
    )


def count_receipts_per_month(
    receipts: DataFrame, items: DataFrame, key: str, keys_from: DataFrame | None = None
) -> DataFrame:
    """Count distinct receipt ids per ``scan_month`` and item ``key`` as ``receipts_scanned``."""
    months = receipts.select(
        "receipt_id", month_start("date_scanned").alias("scan_month")
    )
    line_items = items.select("receipt_id", key)
    joined = salted_join(
        line_items, months.dropna().distinct(), "receipt_id", keys_from=keys_from
    )
    return joined.groupBy("scan_month", key).agg(
        count_distinct("receipt_id").alias("receipts_scanned")
    )


def top_k_with_brands(
    scores: DataFrame, brands: DataFrame, measure: str, k: int
) -> DataFrame:
    """Return the top ``k`` barcodes in rank order, with their max brand id, name and category.

    Each attribute is aggregated independently, so a shared barcode may mix values from several
    brands. Only the top ``k`` rows are broadcast; the catalogue is scanned but never shuffled.
    """
    top_barcodes = top_k(scores, measure, k, "barcode")
    matched_brands = brands.join(broadcast(top_barcodes), "barcode")
    candidates = matched_brands.select(
        *top_barcodes.columns, *BRAND_COLUMNS
    ).unionByName(top_barcodes, allowMissingColumns=True)
    brand_aggs = (F.max(column).alias(column) for column in BRAND_COLUMNS)
    enriched = candidates.groupBy(*top_barcodes.columns).agg(*brand_aggs)
    return enriched.orderBy(*ranking_order(measure, "barcode")).limit(k)


def _get_top_scanned_barcodes(
    receipts: DataFrame, items: DataFrame, brands: DataFrame, k: int
) -> DataFrame:
    counts = count_receipts_per_barcode(
        receipts, filter_by_key_range(items, receipts, "receipt_id")
    )
    return top_k_with_brands(counts, brands, "n_receipts", k).selectExpr(
        "barcode",
        "description",
        "name AS brand_name",
        "category",
        "n_receipts AS receipts_scanned",
    )
