"""Drill-downs into the raw exports, for tracing a loaded value back to its source line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, datediff, to_date

from tillroll.functions.json_values import json_type, key_count, quote_numeric_fields
from tillroll.model import (
    BRAND_EXPORT,
    BRANDS,
    COUNT,
    MODIFIED_AT,
    RECEIPT_EXPORT,
    RECEIPT_ID,
    RECEIPTS,
    USER_EXPORT,
    USERS,
    Field,
)
from tillroll.operators.normalize import flatten_items, extract_typed_rows
from tillroll.sizing import repartition_if_small
from tillroll.sources.documents import LANDED, parse_lines, read_documents
from tillroll.sources.warehouse import Warehouse

__all__ = [
    "item_list_elements",
    "exported_makers",
    "receipt_deliveries",
    "receipt_totals_as_written",
    "exported_login_times",
    "delivery_delays",
]


def item_list_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the JSON type and key count of each element in the exported item arrays."""
    documents = read_documents(
        Warehouse(spark, data_dir), RECEIPT_EXPORT, keep_digits=False
    )
    return flatten_items(documents, ["line_id"]).select(
        "line_id",
        "receipt_id",
        "item_no",
        json_type("item").alias("json_type"),
        key_count("item").alias("n_keys"),
    )


def exported_makers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents per manufacturer (CPG) in the brand export."""
    documents = read_documents(Warehouse(spark, data_dir), BRAND_EXPORT)
    manufacturers = extract_typed_rows(documents, BRANDS.pick("cpg_id", "cpg_ref"))
    return manufacturers.groupBy("cpg_id", "cpg_ref").agg(
        count("*").alias("n_documents")
    )


def receipt_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id and modification time (epoch ms) used to select a receipt's latest version."""
    documents = read_documents(Warehouse(spark, data_dir), RECEIPT_EXPORT)
    fields = (RECEIPT_ID, Field("modified_ms", MODIFIED_AT.path, COUNT))
    return extract_typed_rows(documents, fields, ["line_id", "file_name"])


def receipt_totals_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each exported receipt's spend and item count as both parsed values and raw text."""
    typed_fields = RECEIPTS.pick("total_spent", "purchased_item_count")
    lines = repartition_if_small(
        Warehouse(spark, data_dir).read(RECEIPT_EXPORT.lines_table)
    )
    quoted = lines.withColumn(
        "doc", quote_numeric_fields("doc", [field.path for field in typed_fields])
    )
    documents = parse_lines(quoted).where(col("outcome") == LANDED)
    raw_fields = (
        Field(f"{field.name}_as_written", field.path) for field in typed_fields
    )
    return extract_typed_rows(documents, (*typed_fields, *raw_fields), ["line_id"])


def exported_login_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sign-up and last login times (UTC, millisecond precision) per user export line."""
    documents = read_documents(Warehouse(spark, data_dir), USER_EXPORT)
    return extract_typed_rows(
        documents, USERS.pick("user_id", "created_date", "last_login"), ["line_id"]
    )


def delivery_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count receipt documents by ingestion lag, in days from last modification to staging."""
    documents = read_documents(Warehouse(spark, data_dir), RECEIPT_EXPORT)
    changes = extract_typed_rows(documents, RECEIPTS.pick("modify_date"), ["staged_at"])
    days_late = datediff(to_date("staged_at"), "modify_date").alias("days_late")
    return changes.groupBy(days_late).agg(count("*").alias("n_documents"))
