"""Load the daily exports from tables of raw lines.

Each load writes the full documents to a landing table and then extracts typed rows. Duplicates and
all versions of a record are preserved; the quality and cleansing jobs detect and remove duplicates.
"""

from pyspark.sql import DataFrame, SparkSession

from tillroll.concurrency import run_concurrently
from tillroll.model import (
    BRAND_EXPORT,
    BRANDS,
    EXPORTS,
    MONEY,
    RECEIPT_EXPORT,
    RECEIPT_ITEMS,
    RECEIPTS,
    USER_EXPORT,
    USERS,
    Export,
    Table,
)
from tillroll.operators.normalize import extract_table_rows
from tillroll.operators.reshaping import union_with_label
from tillroll.sources.documents import (
    document_summary_columns,
    documents,
    land_export,
    require_no_rejected_lines,
)
from tillroll.sources.warehouse import Warehouse

__all__ = [
    "json_landing",
    "normalize_users",
    "normalize_brands",
    "normalize_receipts",
    "normalize_receipt_items",
]


def json_landing(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write the three exports to landing tables, marking each line as landed, blank or rejected.

    With ``strict``, any rejected line fails the load before a landing table is modified.
    """
    source = Warehouse(spark, data_dir)
    target = Warehouse.for_output(spark, output_dir)
    if strict:
        for export in EXPORTS:
            require_no_rejected_lines(source, export)

    def land_and_summarize(export: Export) -> tuple[str, DataFrame]:
        landing = land_export(source, target, export)
        return export.name, landing.select(
            "line_id", "outcome", *document_summary_columns()
        )

    return union_with_label(
        "export_name", dict(run_concurrently(spark, land_and_summarize, EXPORTS))
    )


def normalize_users(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load the user export into the typed ``users`` table."""
    return _load_table(spark, data_dir, output_dir, USER_EXPORT, USERS)


def normalize_brands(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load the brand export into the typed ``brands`` table, with two manufacturer columns."""
    return _load_table(spark, data_dir, output_dir, BRAND_EXPORT, BRANDS)


def normalize_receipts(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    money_scale: int = MONEY.scale,
) -> DataFrame:
    """Load the receipt export into the typed ``receipts`` header table.

    ``money_scale=0`` rounds monetary amounts to whole units, like a decimal type with scale 0.
    """
    return _load_table(
        spark, data_dir, output_dir, RECEIPT_EXPORT, RECEIPTS, money_scale
    )


def normalize_receipt_items(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    money_scale: int = MONEY.scale,
) -> DataFrame:
    """Flatten the item lists of the receipt export into the typed ``receipt_items`` table."""
    return _load_table(
        spark, data_dir, output_dir, RECEIPT_EXPORT, RECEIPT_ITEMS, money_scale
    )


def _load_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    export: Export,
    table: Table,
    money_scale: int = MONEY.scale,
) -> DataFrame:
    target = Warehouse.for_output(spark, output_dir)
    landing = land_export(Warehouse(spark, data_dir), target, export)
    return target.replace(
        table.name, extract_table_rows(documents(landing), table, money_scale)
    )
