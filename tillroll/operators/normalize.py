"""Convert JSON documents to typed rows using the model's field definitions, without shuffling."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, expr, split

from tillroll.functions.json_values import cast_sql, extract_array_sql, extract_text_sql
from tillroll.model import (
    ID_PATH,
    ITEM_FIELDS,
    ITEM_LIST_PATH,
    MONEY,
    MONEY_TOTAL,
    RECEIPT_ITEMS,
    TEXT,
    Export,
    Field,
    Table,
)


def extract_document_strings(
    documents: DataFrame, fields: Sequence[Field], keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per document with the ``keep`` columns, then each field as a raw string."""
    field_exprs = (
        f"{extract_text_sql('document', field.path)} AS {field.name}"
        for field in fields
    )
    return documents.selectExpr(*keep, *field_exprs)


def extract_item_strings(
    documents: DataFrame, fields: Sequence[Field], keep: Sequence[str] = ()
) -> DataFrame:
    """Explode items like ``flatten_items``, replacing ``item`` with one string column per field."""
    # Casting the whole array once is twice as fast as extracting each field of each item.
    items = flatten_items(documents, keep, _string_struct_ddl(fields))
    field_exprs = (f"item.{field.path} AS {field.name}" for field in fields)
    return items.selectExpr(*keep, "receipt_id", "item_no", *field_exprs)


def flatten_items(
    documents: DataFrame, keep: Sequence[str] = (), item_type: str = "variant"
) -> DataFrame:
    """Explode each receipt into one row per item. Receipts without an item array yield no rows.

    Returns the ``keep`` columns, ``receipt_id``, a 1-based ``item_no`` and the element as ``item``.
    """
    receipts = documents.withColumn(
        "receipt_id", expr(extract_text_sql("document", ID_PATH))
    )
    items_sql = extract_array_sql("document", ITEM_LIST_PATH, item_type)
    items = receipts.selectExpr(
        *keep, "receipt_id", f"posexplode({items_sql}) AS (position, item)"
    )
    return items.selectExpr(*keep, "receipt_id", "position + 1 AS item_no", "item")


def extract_typed_rows(
    documents: DataFrame,
    fields: Sequence[Field],
    keep: Sequence[str] = (),
    money_scale: int = MONEY.scale,
) -> DataFrame:
    """Return one row per document with the ``keep`` columns, then the typed fields."""
    return _cast_fields(
        extract_document_strings(documents, fields, keep), fields, keep, money_scale
    )


def extract_typed_items(
    documents: DataFrame,
    fields: Sequence[Field] = ITEM_FIELDS,
    keep: Sequence[str] = (),
    money_scale: int = MONEY.scale,
) -> DataFrame:
    """Return one typed row per line item. Non-object elements get a ``receipt_id`` and null fields."""
    return _cast_fields(
        extract_item_strings(documents, fields, keep),
        fields,
        [*keep, "receipt_id"],
        money_scale,
    )


def extract_table_rows(
    documents: DataFrame, table: Table, money_scale: int = MONEY.scale
) -> DataFrame:
    """Extract the rows for one of the model's four tables from an export's documents."""
    if table is RECEIPT_ITEMS:
        return extract_typed_items(documents, money_scale=money_scale)
    return extract_typed_rows(documents, table.fields, money_scale=money_scale)


def sum_item_field(field: Field) -> Column:
    """Sum a money field over each document's items. The result is null if no item has a value."""
    items_sql = extract_array_sql(
        "document", ITEM_LIST_PATH, _string_struct_ddl([field])
    )
    values_sql = (
        f"transform({items_sql}, item -> {cast_sql(f'item.{field.path}', field.type)})"
    )
    total_type = MONEY_TOTAL.simpleString()
    merge_sql = (
        f"(total, value) -> cast(coalesce(total + value, total, value) AS {total_type})"
    )
    return expr(f"aggregate({values_sql}, cast(NULL AS {total_type}), {merge_sql})")


def find_cast_failures(
    documents: DataFrame, export: Export, keep: Sequence[str]
) -> DataFrame:
    """Return one row per non-null value that would be cast to null, in a single pass.

    The columns are ``table_name``, ``keep``, ``item_no`` (0 for document-level fields) and
    ``column_name``.
    """
    table = export.table
    document_failures_sql = _cast_failures_sql(table.fields, lambda field: field.name)
    failures_sql = f"array(named_struct('table_name', '{table.name}', 'failures', {document_failures_sql}))"
    if RECEIPT_ITEMS in export.child_tables:
        items_sql = extract_array_sql(
            "document", ITEM_LIST_PATH, _string_struct_ddl(ITEM_FIELDS)
        )
        item_failures_sql = _cast_failures_sql(
            ITEM_FIELDS, lambda field: f"item.{field.path}"
        )
        item_struct_sql = f"named_struct('table_name', '{RECEIPT_ITEMS.name}', 'failures', {item_failures_sql})"
        failures_sql = f"concat({failures_sql}, coalesce(transform({items_sql}, item -> {item_struct_sql}), array()))"
    return (
        extract_document_strings(documents, table.fields, [*keep, "document"])
        .selectExpr(*keep, f"posexplode({failures_sql}) AS (item_no, place)")
        .where("place.failures <> ''")
        .withColumn("column_name", explode(split("place.failures", ",")))
        .select("place.table_name", *keep, "item_no", "column_name")
    )


def _cast_failures_sql(
    fields: Sequence[Field], get_raw_sql: Callable[[Field], str]
) -> str:
    """Build SQL for the comma-separated names of fields whose non-null raw value casts to null."""
    failure_exprs = (
        f"if({get_raw_sql(f)} IS NOT NULL AND {cast_sql(get_raw_sql(f), f.type)} IS NULL, '{f.name}', NULL)"
        for f in fields
        if f.type != TEXT
    )
    return f"concat_ws(',', {', '.join(failure_exprs)})"


def _string_struct_ddl(fields: Sequence[Field]) -> str:
    return "struct<" + ", ".join(f"{field.path}: string" for field in fields) + ">"


def _cast_fields(
    df: DataFrame, fields: Sequence[Field], keep: Sequence[str], money_scale: int
) -> DataFrame:
    cast_exprs = (
        f"{cast_sql(field.name, field.type, money_scale)} AS {field.name}"
        for field in fields
    )
    return df.selectExpr(*keep, *cast_exprs)
