"""Daily data quality alerts for incoming receipts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, isnotnull, isnull, lit, when

from tillroll.functions.numbers import differs, ratio, sum_or_zero
from tillroll.model import (
    MODIFIED_AT,
    RECEIPT_EXPORT,
    RECEIPT_ITEMS,
    RECEIPTS,
    STATUS_COLUMN,
)
from tillroll.operators.joins import distinct_keys
from tillroll.operators.normalize import sum_item_field, extract_typed_rows
from tillroll.plans.quality.audits import DEFAULT_THRESHOLD
from tillroll.sources.documents import documents, parse_lines
from tillroll.sources.scratch import materialize
from tillroll.streaming.first_sightings import deduplicate_stream
from tillroll.streaming.runner import MIN_BATCHES, ExportStream
from tillroll.streaming.running_sums import accumulate_running_sums

__all__ = ["stream_quality_alerts"]

ALERTS_TABLE = "daily_quality_alerts"
ALERT_KEY = ("date_scanned", "check_name")
CHECKS = ("missing_user", "unknown_user", "duplicate", "spend_mismatch")

# Documents that match on these columns are deliveries of the same receipt version.
STATE_KEY = ("date_scanned", "receipt_id", "modified_at", STATUS_COLUMN)


def stream_quality_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    min_batches: int = MIN_BATCHES,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Track daily rates of missing users, unknown users, duplicates and spend mismatches.

    After each batch, ``daily_quality_alerts`` has one row per scan date and check, with ``alert``
    set where the rate exceeds ``threshold``. Late-arriving lines update their original scan date.
    """
    stream = ExportStream(spark, RECEIPT_EXPORT, data_dir, output_dir, min_batches)

    def process_batch(events: DataFrame, batch_id: int) -> None:
        user_counts = materialize(_aggregate_user_counts(events), "daily-tallies")
        daily_counts = _aggregate_daily_counts(
            user_counts, stream.known_users(user_counts)
        )
        totals = accumulate_running_sums(
            stream.target, ALERTS_TABLE, daily_counts, ALERT_KEY, batch_id
        )
        rate = ratio("n_failed", "n_total")
        stream.target.replace(
            ALERTS_TABLE, totals.withColumns({"rate": rate, "alert": rate > threshold})
        )

    stream.catch_up(ALERTS_TABLE, _build_receipt_events, process_batch)
    return stream.target.read(ALERTS_TABLE).drop("batch_id")


def _build_receipt_events(lines: DataFrame) -> DataFrame:
    """Emit one event per delivery, plus one for the first occurrence of each receipt version.

    The daily duplicate count is the number of deliveries with an id minus the number of first
    occurrences, so it can be accumulated incrementally across batches.
    """
    (price_field,) = RECEIPT_ITEMS.pick("final_price")
    fields = RECEIPTS.pick(
        "date_scanned", "receipt_id", STATUS_COLUMN, "user_id", "total_spent"
    )
    landed = documents(parse_lines(lines)).withColumn(
        "item_spend", sum_item_field(price_field)
    )
    receipts = extract_typed_rows(
        landed, (*fields, MODIFIED_AT), ["line_id", "item_spend"]
    )

    # Both event types share one parse. The unique line id lets each delivery survive deduplication.
    is_delivery = col("is_delivery")
    has_id = isnotnull("receipt_id")
    delivery_columns = {
        "line_id": col("line_id"),
        "user_id": col("user_id"),
        "has_id": has_id,
        "spend_mismatch": differs("total_spent", "item_spend"),
    }
    return deduplicate_stream(
        receipts.where(isnotnull("date_scanned"))
        .withColumn("is_delivery", explode(lit([True, False])))
        .where(is_delivery | has_id)
        .select(
            "date_scanned",
            is_delivery,
            *(
                when(is_delivery, value).alias(name)
                for name, value in delivery_columns.items()
            ),
            *(when(~is_delivery, col(name)).alias(name) for name in STATE_KEY[1:]),
        )
    )


def _aggregate_user_counts(events: DataFrame) -> DataFrame:
    """Pre-aggregate by scan date and user to limit skew in the user lookup."""
    return events.groupBy("date_scanned", "user_id").agg(
        count_if("is_delivery").alias("n_total"),
        (count_if("has_id") - count_if(~col("is_delivery"))).alias("duplicate"),
        count_if("spend_mismatch").alias("spend_mismatch"),
    )


def _aggregate_daily_counts(user_counts: DataFrame, users: DataFrame) -> DataFrame:
    known_users = distinct_keys(users, "user_id").withColumn("is_known", lit(True))
    n_total = col("n_total")
    has_user = isnotnull("user_id")
    return (
        user_counts.join(known_users, "user_id", "left")
        .groupBy("date_scanned")
        .agg(
            sum_or_zero(when(~has_user, n_total)).alias("missing_user"),
            sum_or_zero(when(has_user & isnull("is_known"), n_total)).alias(
                "unknown_user"
            ),
            *(
                F.sum(name).alias(name)
                for name in ("duplicate", "spend_mismatch", "n_total")
            ),
        )
        .unpivot(["date_scanned", "n_total"], CHECKS, "check_name", "n_failed")
        .select(*ALERT_KEY, "n_failed", "n_total")
    )
