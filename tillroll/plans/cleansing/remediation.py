"""Run all standard repairs, producing four consistent tables and a row count reconciliation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
)

from tillroll.concurrency import run_concurrently
from tillroll.errors import DataError
from tillroll.model import BRANDS, RECEIPT_ITEMS, RECEIPTS, TABLES, USERS, Table
from tillroll.operators.checks import find_orphan_keys, require_unique
from tillroll.operators.choosing import deduplicate_by_max, deduplicate_by_min
from tillroll.operators.joins import with_match_flag
from tillroll.operators.reshaping import union_with_label
from tillroll.plans.cleansing.catalogue import find_catalogue_additions
from tillroll.plans.quality.audits import quality_audit
from tillroll.plans.quality.findings import receipt_findings
from tillroll.sources.scratch import materialize
from tillroll.sources.warehouse import Warehouse

__all__ = ["remediate_warehouse"]

UNIQUE_KEYS = {USERS: "user_id", BRANDS: "barcode", RECEIPTS: "receipt_id"}
FOREIGN_KEY_RELATIONSHIPS = ((RECEIPTS, USERS), (RECEIPT_ITEMS, RECEIPTS))
RECEIPT_CHECKS = ("unknown_user", "spend_mismatch", "count_mismatch")
ROW_COUNT_COLUMNS = ("n_before", "n_merged", "n_held", "n_added", "n_after")
BRAND_ADDITIONS_TABLE = "brand_additions"


def remediate_warehouse(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Publish repaired users, brands, receipts and items, and return a row count reconciliation.

    Users, barcodes and receipts are deduplicated. A receipt and its items are quarantined if its
    user is unknown or its totals do not match its line items. Rows with a null key are also
    quarantined. Quarantined rows are written to ``<table>_held`` with a ``reason``. Barcodes whose
    descriptions start with a known brand name are added to the catalogue. The output tables are
    validated, and quality audits are written to ``audit_before`` and ``audit_after``. The inputs
    are never modified, so an interrupted run is safe to retry.
    """
    source = Warehouse(spark, data_dir)
    target = Warehouse.for_output(spark, output_dir)
    if source.files.qualified(source.root) == target.files.qualified(target.root):
        raise ValueError(
            "output_dir must differ from data_dir, whose tables stay unchanged"
        )

    repairs = (_repair_users, _repair_brands, _repair_receipts)
    *_, findings = run_concurrently(
        spark, lambda repair: repair(source, target), repairs
    )
    _validate_integrity(target)
    audit_options = [
        dict(
            data_dir=source.root,
            output_dir=f"{target.root}/audit_before",
            findings=findings,
        ),
        dict(data_dir=target.root, output_dir=f"{target.root}/audit_after"),
    ]
    before, after = run_concurrently(
        spark, lambda options: quality_audit(spark, **options), audit_options
    )
    return target.replace(
        "remediation_ledger", _build_row_count_report(target, before, after)
    )


def _repair_users(source: Warehouse, target: Warehouse) -> None:
    accounts = deduplicate_by_max(
        _quarantine_null_keys(source, target, USERS), "user_id", ["last_login"]
    )
    target.replace(USERS.name, accounts)


def _repair_brands(source: Warehouse, target: Warehouse) -> None:
    entries = deduplicate_by_min(
        _quarantine_null_keys(source, target, BRANDS), "barcode", ["brand_id"]
    )
    tables = map(source.read, (RECEIPT_ITEMS.name, BRANDS.name, "brand_dictionary"))
    additions = target.replace(
        BRAND_ADDITIONS_TABLE, find_catalogue_additions(*tables, max_words=None)
    )
    new_entries = additions.select("barcode", "name")
    target.replace(
        BRANDS.name, entries.unionByName(new_entries, allowMissingColumns=True)
    )


def _repair_receipts(source: Warehouse, target: Warehouse) -> DataFrame:
    """Publish receipts and items, and return findings for all input receipts for the audit."""
    users, receipts, items = (
        source.read(table.name) for table in (USERS, RECEIPTS, RECEIPT_ITEMS)
    )
    checked_columns = ["total_spent", "purchased_item_count", "user_id"]
    passthrough_columns = [
        column for column in RECEIPTS.columns[1:] if column not in checked_columns
    ]
    findings = receipt_findings(receipts, items, users, passthrough_columns)
    findings = materialize(
        findings.select(*RECEIPTS.columns, *RECEIPT_CHECKS), "receipt-findings"
    )

    has_id = isnotnull("receipt_id")
    latest_receipts = deduplicate_by_max(
        findings.where(has_id), "receipt_id", ["modify_date", *checked_columns]
    )
    headers = latest_receipts.unionByName(findings.where(~has_id))
    reasons = [
        when(~has_id, "no_receipt_id"),
        *(when(col(check), check) for check in RECEIPT_CHECKS),
    ]
    valid_receipts = _quarantine_and_publish(
        target, RECEIPTS, headers, concat_ws(",", *reasons)
    )

    flagged_items = with_match_flag(items, valid_receipts, "receipt_id", "stays")
    _quarantine_and_publish(
        target,
        RECEIPT_ITEMS,
        flagged_items,
        expr("if(stays, '', 'receipt_held_or_absent')"),
    )
    return findings


def _quarantine_null_keys(
    source: Warehouse, target: Warehouse, table: Table
) -> DataFrame:
    """Quarantine rows with a null key and return the remaining rows."""
    df = source.read(table.name)
    key = UNIQUE_KEYS[table]
    target.replace(
        _held(table), df.where(isnull(key)).withColumn("reason", lit(f"no_{key}"))
    )
    return df.where(isnotnull(key))


def _quarantine_and_publish(
    target: Warehouse, table: Table, df: DataFrame, reason: Column
) -> DataFrame:
    """Quarantine rows with a non-empty ``reason``; publish and return those with an empty one."""
    df = materialize(
        df.select(*table.columns, reason.alias("reason")), f"judged-{table.name}"
    )
    target.replace(_held(table), df.where("reason <> ''"))
    return target.replace(table.name, df.where("reason = ''").drop("reason"))


def _held(table: Table) -> str:
    return f"{table.name}_held"


def _validate_integrity(target: Warehouse) -> None:
    for table, key in UNIQUE_KEYS.items():
        require_unique(target.read(table.name), key)
    for child, parent in FOREIGN_KEY_RELATIONSHIPS:
        key = parent.id_column
        if orphan := find_orphan_keys(
            target.read(child.name), target.read(parent.name), key
        ).first():
            raise DataError(
                f"{child.name} has {key} {orphan[key]!r}, which {parent.name} lacks"
            )


def _build_row_count_report(
    target: Warehouse, audit_before: DataFrame, audit_after: DataFrame
) -> DataFrame:
    """Build the per-table row count reconciliation, measuring each count independently.

    Total and duplicate row counts are reused from the audits, which have just computed them.
    """
    n_rows = count("*").alias("n")
    quarantine_counts = {
        table.name: target.read(_held(table), table.schema).agg(n_rows)
        for table in TABLES
    }
    is_duplicate_check = col("check_name").isin(
        [f"duplicate_{key}" for key in UNIQUE_KEYS.values()]
    )
    metrics = {
        "n_before": audit_before.selectExpr("table_name", "n_total AS n"),
        "n_merged": audit_before.where(is_duplicate_check).selectExpr(
            "table_name", "n_failed AS n"
        ),
        "n_held": union_with_label("table_name", quarantine_counts),
        "n_added": union_with_label(
            "table_name", {BRANDS.name: target.read(BRAND_ADDITIONS_TABLE).agg(n_rows)}
        ),
        "n_after": audit_after.selectExpr("table_name", "n_total AS n"),
    }
    # Use max because every check on a table repeats its total. Missing metrics default to 0.
    columns = (
        expr(f"max(if(figure = '{name}', n, 0)) AS {name}")
        for name in ROW_COUNT_COLUMNS
    )
    return union_with_label("figure", metrics).groupBy("table_name").agg(*columns)
