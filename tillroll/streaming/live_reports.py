"""Streaming business reports that handle late, duplicate and updated receipts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, isnotnull, struct, when

from tillroll.functions.dates import month_start
from tillroll.functions.numbers import divide_to_cents
from tillroll.model import (
    BRANDS,
    COUNT,
    MODIFIED_AT,
    MONEY_TOTAL,
    RECEIPT_EXPORT,
    RECEIPT_ITEMS,
    RECEIPTS,
    STATUS_COLUMN,
    Field,
)
from tillroll.operators.normalize import extract_typed_items, extract_typed_rows
from tillroll.operators.ranking import top_k_per_month
from tillroll.sources.documents import documents, parse_lines
from tillroll.sources.scratch import cached, materialize
from tillroll.streaming.first_sightings import deduplicate_stream
from tillroll.streaming.newest_values import build_latest_value_changelog
from tillroll.streaming.runner import MIN_BATCHES, ExportStream
from tillroll.streaming.running_sums import accumulate_running_sums

__all__ = ["stream_status_totals", "stream_monthly_top_barcodes"]

TOTALS_TABLE = "status_totals"
RANKING_TABLE = "monthly_top_barcodes"

STATE_COLUMNS = (STATUS_COLUMN, "total_spent", "purchased_item_count")


def stream_status_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    min_batches: int = MIN_BATCHES,
) -> DataFrame:
    """Return the receipt count, average spend and items purchased per status.

    Only each receipt's latest state counts: on a change, the old state is retracted from the
    running sums and the new one is added. ``status_totals`` is up to date after every batch.
    """
    stream = ExportStream(spark, RECEIPT_EXPORT, data_dir, output_dir, min_batches)
    target = stream.target

    def write_batch(changes: DataFrame, batch_id: int) -> None:
        deltas = materialize(_compute_status_deltas(changes), "status-moves")
        sums = accumulate_running_sums(
            target, TOTALS_TABLE, deltas, [STATUS_COLUMN], batch_id
        )
        target.replace(TOTALS_TABLE, _with_metrics(sums.where(col("n_receipts") > 0)))

    stream.catch_up(TOTALS_TABLE, _get_state_changes, write_batch, "update")
    metric_columns = ("n_receipts", "average_spend", "total_num_purchased_items")
    return target.read(TOTALS_TABLE).select(STATUS_COLUMN, *metric_columns)


def stream_monthly_top_barcodes(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    min_batches: int = MIN_BATCHES,
    k: int = 5,
) -> DataFrame:
    """Return the top ``k`` barcodes per scan month by distinct receipt count, with brand names.

    Counts only increase, so each top barcode was either already in the top ``k`` or updated in
    this batch. Ranking only those keeps ``monthly_top_barcodes`` exact after every batch.
    """
    stream = ExportStream(spark, RECEIPT_EXPORT, data_dir, output_dir, min_batches)

    def write_batch(updates: DataFrame, _batch_id: int) -> None:
        existing = stream.target.read_for_update(RANKING_TABLE, updates.schema)
        candidates = updates if existing is None else updates.unionByName(existing)
        counts = candidates.groupBy("scan_month", "barcode").agg(
            F.max("receipts_scanned").alias("receipts_scanned")
        )
        with cached(top_k_per_month(counts, "barcode", "receipts_scanned", k)) as top_k:
            stream.target.replace(
                RANKING_TABLE, _with_brand_names(top_k, stream.source.read(BRANDS.name))
            )

    stream.catch_up(RANKING_TABLE, _count_monthly_barcodes, write_batch, "update")
    return stream.target.read(RANKING_TABLE)


def _get_state_changes(lines: DataFrame) -> DataFrame:
    epoch_millis = Field("modified_ms", MODIFIED_AT.path, COUNT)
    fields = (*RECEIPTS.pick("receipt_id", *STATE_COLUMNS), MODIFIED_AT, epoch_millis)
    states = extract_typed_rows(documents(parse_lines(lines)), fields, ["line_id"])
    version = when(isnotnull("modified_at"), col("modified_ms"))
    states_with_id = states.where(isnotnull("receipt_id"))
    return build_latest_value_changelog(
        states_with_id, "receipt_id", version, struct(*STATE_COLUMNS)
    )


def _compute_status_deltas(changes: DataFrame) -> DataFrame:
    """Compute the batch's net change to each sum per status: new states minus retracted ones."""
    sign = col("sign")
    return changes.groupBy(STATUS_COLUMN).agg(
        F.sum(sign).alias("n_receipts"),
        F.sum(sign * col("total_spent")).cast(MONEY_TOTAL).alias("spend"),
        F.sum(when(isnotnull("total_spent"), sign)).alias("n_spends"),
        F.sum(sign * col("purchased_item_count")).alias("items"),
        F.sum(when(isnotnull("purchased_item_count"), sign)).alias("n_item_counts"),
    )


def _with_metrics(sums: DataFrame) -> DataFrame:
    return sums.withColumns(
        {
            "average_spend": divide_to_cents(col("spend"), col("n_spends")),
            "total_num_purchased_items": when(col("n_item_counts") > 0, col("items")),
        }
    )


def _count_monthly_barcodes(lines: DataFrame) -> DataFrame:
    receipts = extract_typed_rows(
        documents(parse_lines(lines)), RECEIPTS.pick("date_scanned"), ["document"]
    )
    receipts = receipts.withColumn("scan_month", month_start("date_scanned"))
    scans = extract_typed_items(receipts, RECEIPT_ITEMS.pick("barcode"), ["scan_month"])
    return (
        deduplicate_stream(scans, required=["scan_month", "receipt_id"])
        .groupBy("scan_month", "barcode")
        .agg(count("*").alias("receipts_scanned"))
    )


def _with_brand_names(top_k: DataFrame, brands: DataFrame) -> DataFrame:
    """Add brand names without shuffling all of ``brands``. Neither broadcast has more rows than ``top_k``."""
    brand_names = (
        brands.join(broadcast(top_k), "barcode", "left_semi")
        .groupBy("barcode")
        .agg(F.max("name").alias("brand_name"))
    )
    # If a query uses a cached batch twice, Spark recomputes the second use, including its state.
    brand_names = materialize(brand_names, "leader-names")
    return top_k.join(broadcast(brand_names), "barcode", "left").selectExpr(
        "scan_month",
        "rank AS barcode_rank",
        "barcode",
        "brand_name",
        "receipts_scanned",
    )
