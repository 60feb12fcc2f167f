"""Upsert the daily exports into the warehouse tables.

A merge reads its table from ``output_dir`` if it exists there, and otherwise from ``data_dir``.
The two directories may be the same. Only files containing a changed id are rewritten, and they are
swapped out once the new files are complete. Merges are idempotent: reapplying an export changes no
rows or outcomes, so an interrupted job is safe to rerun.

Rejected lines and documents without an id are quarantined in the export's landing table.
"""

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    struct,
    to_date,
    when,
)

from tillroll.model import (
    BRAND_EXPORT,
    BRANDS,
    MODIFIED_AT,
    RECEIPT_EXPORT,
    RECEIPT_ID,
    RECEIPT_ITEMS,
    RECEIPTS,
    USER_EXPORT,
    USERS,
    Table,
)
from tillroll.operators.checks import find_duplicate_keys, require_unique
from tillroll.operators.choosing import deduplicate_by_max, deduplicate_by_min
from tillroll.operators.joins import salted_join, distinct_keys, filter_by_key_range
from tillroll.operators.normalize import extract_typed_items, extract_typed_rows
from tillroll.sources.documents import documents, land_export
from tillroll.sources.scratch import materialize
from tillroll.sources.warehouse import Warehouse

__all__ = [
    "upsert_users",
    "upsert_receipts",
    "upsert_receipt_items",
    "enforce_unique_barcodes",
]

# Composite key that uniquely identifies a source line across exports.
LINE_KEY = ("line_id", "file_name", "staged_at")


def upsert_users(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert the user export into ``users``, keeping the row with the latest login per user.

    Ties prefer later lines, and incoming rows over existing ones. Applied changes are written to
    ``user_changes``. The result marks each user as inserted, updated or kept.
    """
    source = Warehouse(spark, data_dir)
    target = Warehouse.for_output(spark, output_dir)
    docs = documents(land_export(source, target, USER_EXPORT, require_id=True))
    incoming = extract_typed_rows(docs, USERS.fields, LINE_KEY)
    existing = _read_current_table(source, target, USERS)
    duplicate_ids = find_duplicate_keys(existing, "user_id").select("user_id")
    ids = materialize(
        distinct_keys(incoming.select("user_id").union(duplicate_ids), "user_id"), "ids"
    )

    is_existing = isnull("line_id")
    latest = deduplicate_by_max(
        _filter_by_ids(existing, ids, "user_id").unionByName(
            incoming, allowMissingColumns=True
        ),
        "user_id",
        ["last_login", "line_id"],
        bool_or(is_existing).alias("was_stored"),
    )
    latest = materialize(latest, "current-accounts")
    changes = _write_change_log(
        target, "user_changes", latest.where(~is_existing), "user_id"
    )
    merged = _upsert(
        target,
        USERS,
        existing,
        ids,
        changes,
        restored=latest.where(is_existing),
        is_unwanted=isnull("user_id"),
    )
    return _with_outcomes(merged, changes, USERS)


def upsert_receipts(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert new and changed receipts into ``receipts``, ignoring stale and duplicate records.

    Applied changes are written to ``receipt_changes``. The result is the merged table with
    each row's outcome: inserted, updated or kept.
    """
    source = Warehouse(spark, data_dir)
    target = Warehouse.for_output(spark, output_dir)
    docs = documents(land_export(source, target, RECEIPT_EXPORT, require_id=True))
    existing = _read_current_table(source, target, RECEIPTS)
    incoming = extract_typed_rows(docs, (*RECEIPTS.fields, MODIFIED_AT), LINE_KEY)
    upserts = _get_receipt_upserts(incoming, existing)
    changes = _write_change_log(target, "receipt_changes", upserts, "receipt_id")
    return _with_outcomes(
        _upsert(target, RECEIPTS, existing, changes, changes), changes, RECEIPTS
    )


def upsert_receipt_items(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Sync ``receipt_items`` with the export by replacing all items of each changed receipt.

    Items have no primary key, so they can't be upserted individually. The result is the merged
    table with each row's ``origin``: ``export`` for rows from this export, otherwise ``stored``.
    The job produces the same rows whether it runs before or after ``upsert_receipts``.
    """
    source = Warehouse(spark, data_dir)
    target = Warehouse.for_output(spark, output_dir)
    docs = documents(land_export(source, target, RECEIPT_EXPORT, require_id=True))
    incoming = extract_typed_rows(docs, (RECEIPT_ID, MODIFIED_AT), ["line_id"])
    upserts = _get_receipt_upserts(
        incoming, _read_current_table(source, target, RECEIPTS)
    )
    changes = target.replace("receipt_item_changes", upserts.drop("was_stored"))

    new_items = extract_typed_items(docs.join(changes, "line_id", "left_semi"))
    merged = _upsert(
        target,
        RECEIPT_ITEMS,
        _read_current_table(source, target, RECEIPT_ITEMS),
        changes,
        new_items,
    )
    return merged.selectExpr(
        *RECEIPT_ITEMS.columns, "if(is_added, 'export', 'stored') AS origin"
    )


def enforce_unique_barcodes(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load the brand export, validating each document against a one-brand-per-barcode constraint.

    A barcode's owner is its smallest existing ``brand_id``, or else the first brand to use it in
    the export. ``brand_verdicts`` holds all documents, partitioned by verdict: accepted, conflict
    or incomplete. ``brands_unique`` holds one row per owned barcode: the last accepted document,
    or else the owner's existing row.
    """
    source = Warehouse(spark, data_dir)
    target = Warehouse.for_output(spark, output_dir)
    docs = documents(land_export(source, target, BRAND_EXPORT))
    incoming = extract_typed_rows(docs, BRANDS.fields, ["line_id"])
    existing = _read_current_table(source, target, BRANDS, "brands_unique")

    is_complete = isnotnull("brand_id") & isnotnull("barcode")
    owner_candidates = existing.unionByName(incoming, allowMissingColumns=True).where(
        is_complete
    )
    # Existing rows take precedence because their line_id is null, which sorts first.
    first_brand_id = F.min(struct("line_id", "brand_id"))["brand_id"]
    owners = owner_candidates.groupBy("barcode").agg(
        first_brand_id.alias("owner_brand_id")
    )
    verdict = (
        when(~is_complete, "incomplete")
        .when(col("brand_id") == col("owner_brand_id"), "accepted")
        .otherwise("conflict")
    )
    validated = salted_join(incoming, owners, "barcode", "left").withColumn(
        "verdict", verdict
    )
    validated = target.replace("brand_verdicts", validated, partition_by=["verdict"])

    accepted = validated.where(col("verdict") == "accepted").select(*incoming.columns)
    combined = existing.where(is_complete).unionByName(
        accepted, allowMissingColumns=True
    )
    deduplicated = deduplicate_by_min(
        combined.withColumn("age", -col("line_id")), "barcode", ["age"]
    )
    catalogue = target.replace(
        "brands_unique", deduplicated.select(*BRANDS.columns), BRANDS.schema
    )
    require_unique(catalogue, "barcode")
    return validated.select(
        "line_id", "brand_id", "barcode", "owner_brand_id", "verdict"
    )


def _read_current_table(
    source: Warehouse, target: Warehouse, table: Table, target_name: str = ""
) -> DataFrame:
    """Read the previously merged table from ``target``, falling back to the source table."""
    merged = target.read_for_update(target_name or table.name, table.schema)
    return source.read(table.name) if merged is None else merged


def _filter_by_ids(df: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Semi-join ``df`` to ``ids``. No shuffle of ``df`` is needed if ``ids`` can be broadcast."""
    return salted_join(
        filter_by_key_range(df, ids, key), ids.select(key), key, "left_semi"
    )


def _get_receipt_upserts(incoming: DataFrame, receipts: DataFrame) -> DataFrame:
    """Return each receipt's latest incoming version with a ``was_stored`` flag, unless stale."""
    latest = deduplicate_by_max(incoming, "receipt_id", ["modified_at", "line_id"])
    latest = materialize(latest, "newest-states")
    matched = _filter_by_ids(
        receipts.select("receipt_id", "modify_date"), latest, "receipt_id"
    )
    existing = matched.groupBy("receipt_id").agg(
        F.max("modify_date").alias("stored_day"), lit(True).alias("was_stored")
    )
    is_current = isnull("stored_day") | (col("stored_day") <= to_date("modified_at"))
    return (
        latest.join(existing, "receipt_id", "left").where(is_current).drop("stored_day")
    )


def _write_change_log(
    target: Warehouse, name: str, upserts: DataFrame, key: str
) -> DataFrame:
    """Write pending upserts and their ``outcome`` to the change log before the table is modified.

    Lines logged by the previous run keep their original outcome, even though their ids now exist.
    """
    outcome = when(col("was_stored"), "updated").otherwise("inserted")
    if (previous_log := target.read_for_update(name)) is not None:
        joined = upserts.join(
            previous_log.select(key, *LINE_KEY, "outcome"), [key, *LINE_KEY], "left"
        )
        upserts = joined.select(*upserts.columns, "outcome")
        outcome = coalesce("outcome", outcome)
    return target.replace(
        name, upserts.withColumn("outcome", outcome).drop("was_stored")
    )


def _upsert(
    target: Warehouse,
    table: Table,
    existing: DataFrame,
    ids: DataFrame,
    new_rows: DataFrame,
    restored: DataFrame | None = None,
    is_unwanted: Column | None = None,
) -> DataFrame:
    """Replace rows matching ``ids`` with ``new_rows`` and return the table with ``is_added``.

    ``restored`` holds existing rows to retain even though they match ``ids``. Existing rows that
    satisfy ``is_unwanted`` are deleted regardless of id.
    """
    key = table.id_column
    file_name = col("_metadata.file_name")
    old_files = None
    is_unwanted = lit(False) if is_unwanted is None else is_unwanted
    if target.is_plain_folder(table.name):
        key_files = existing.select(key, file_name)
        affected = _filter_by_ids(key_files, ids, key).union(
            key_files.where(is_unwanted)
        )
        affected_files = [
            name for (name,) in affected.select("file_name").distinct().collect()
        ]
        existing = existing.where(file_name.isin(affected_files))
        old_files = list(map(unquote, affected_files))

    retained = salted_join(
        existing.where(~is_unwanted), ids.select(key), key, "left_anti"
    )
    if restored is not None:
        retained = retained.unionByName(restored.select(*table.columns))
    return target.replace_files(
        table.name, old_files, retained, new_rows.select(*table.columns)
    )


def _with_outcomes(merged: DataFrame, changes: DataFrame, table: Table) -> DataFrame:
    unchanged = merged.where("NOT is_added").select(
        *table.columns, lit("kept").alias("outcome")
    )
    return unchanged.unionByName(changes.select(*unchanged.columns))
