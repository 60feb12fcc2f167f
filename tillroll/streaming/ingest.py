"""Streaming ingestion of receipts and new accounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    isnotnull,
    struct,
    when,
)

from tillroll.concurrency import run_concurrently
from tillroll.model import RECEIPT_EXPORT, RECEIPTS, USER_EXPORT, USERS
from tillroll.operators.choosing import deduplicate_by_max
from tillroll.operators.joins import find_unmatched_groups
from tillroll.operators.normalize import extract_typed_items, extract_typed_rows
from tillroll.operators.reshaping import union_with_label
from tillroll.sources.documents import LANDED, documents, parse_lines
from tillroll.sources.scratch import cached, materialize
from tillroll.sources.warehouse import Warehouse
from tillroll.streaming.runner import MIN_BATCHES, ExportStream

__all__ = ["stream_receipt_ingest", "stream_dedupe_users"]

RECEIPTS_TABLE = "ingested_receipts"
ITEMS_TABLE = "ingested_receipt_items"
SKIPPED_LINES_TABLE = "skipped_receipt_lines"
ACCOUNTS_TABLE = "new_accounts"
ACCOUNT_UPDATES_TABLE = "new_account_updates"

LINEAGE_COLUMNS = ("line_id", "file_name")


def stream_receipt_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    min_batches: int = MIN_BATCHES,
) -> DataFrame:
    """Ingest each incoming receipt line exactly once and return a per-file ingestion report.

    Documents are appended to ``ingested_receipts`` and ``ingested_receipt_items``, and all other
    lines to ``skipped_receipt_lines``. The report is computed from those three stored tables.
    """
    stream = ExportStream(spark, RECEIPT_EXPORT, data_dir, output_dir, min_batches)

    def write_batch(parsed: DataFrame, batch_id: int) -> None:
        outputs = {
            RECEIPTS_TABLE: extract_typed_rows(
                documents(parsed), RECEIPTS.fields, LINEAGE_COLUMNS
            ),
            ITEMS_TABLE: extract_typed_items(documents(parsed), keep=LINEAGE_COLUMNS),
            SKIPPED_LINES_TABLE: parsed.where(col("outcome") != LANDED).drop(
                "document"
            ),
        }
        with cached(parsed):
            run_concurrently(
                spark,
                lambda t: stream.target.put_batch(t, batch_id, outputs[t]),
                outputs,
            )

    stream.catch_up(RECEIPTS_TABLE, parse_lines, write_batch)
    return _build_ingestion_report(stream.target)


def stream_dedupe_users(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    min_batches: int = MIN_BATCHES,
) -> DataFrame:
    """Ingest each incoming account missing from ``users`` exactly once, keeping its earliest line.

    ``new_accounts`` gets one row per id, in the batch where it first appears. When an id recurs,
    its updated count and any late-arriving earlier line go to ``new_account_updates``. Each batch
    therefore writes only its own ids. Returns the latest version of each account.
    """
    stream = ExportStream(spark, USER_EXPORT, data_dir, output_dir, min_batches)

    def write_batch(updates: DataFrame, batch_id: int) -> None:
        updates = materialize(updates, "changed-accounts")
        with cached(
            find_unmatched_groups(updates, stream.known_users(updates), "user_id")
        ) as unmatched:
            for table, condition in {
                ACCOUNT_UPDATES_TABLE: "NOT is_new",
                ACCOUNTS_TABLE: "is_new",
            }.items():
                stream.target.put_batch(
                    table, batch_id, unmatched.where(condition).drop("is_new")
                )

    stream.catch_up(ACCOUNTS_TABLE, _get_first_occurrences, write_batch, "update")
    versions = stream.target.read(ACCOUNTS_TABLE).unionByName(
        stream.target.read(ACCOUNT_UPDATES_TABLE)
    )
    return deduplicate_by_max(versions.drop("batch_id"), "user_id", ["n_deliveries"])


def _get_first_occurrences(lines: DataFrame) -> DataFrame:
    """Return each id's earliest line and line count. ``is_new`` marks ids seen in only one batch."""
    accounts = extract_typed_rows(
        documents(parse_lines(lines)), USERS.fields, ["line_id"]
    )
    record = struct(col("line_id").alias("first_line_id"), *USERS.columns[1:])
    return (
        accounts.where(isnotnull("user_id"))
        .withColumn("batch_time", current_timestamp())
        .groupBy("user_id")
        .agg(
            F.min(record).alias("first"),
            count("*").alias("n_deliveries"),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
        .select("user_id", "first.*", "n_deliveries", "is_new")
        .select(*USERS.columns, "first_line_id", "n_deliveries", "is_new")
    )


def _build_ingestion_report(target: Warehouse) -> DataFrame:
    amount_exprs = {
        RECEIPTS_TABLE: "total_spent",
        ITEMS_TABLE: "final_price",
        SKIPPED_LINES_TABLE: "NULL",
    }
    amounts_by_table = {
        table: target.read(table).selectExpr("file_name", f"{amount_expr} AS amount")
        for table, amount_expr in amount_exprs.items()
    }
    is_header, is_item, is_skipped = (col("table") == table for table in amount_exprs)
    return (
        union_with_label("table", amounts_by_table)
        .groupBy("file_name")
        .agg(
            count_if(is_header | is_skipped).alias("n_lines"),
            count_if(is_header).alias("n_receipts"),
            count_if(is_item).alias("n_items"),
            count_if(is_skipped).alias("n_skipped"),
            F.sum(when(is_header, col("amount"))).alias("header_spend"),
            F.sum(when(is_item, col("amount"))).alias("item_spend"),
        )
    )
