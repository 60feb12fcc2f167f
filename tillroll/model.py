"""The data model: schemas for four typed tables and each column's path in the JSON exports.

Primary and foreign keys are not enforced. Any column may be null and any id or whole row may be
duplicated, so every job documents how it handles nulls, duplicates and unmatched rows.
"""

from dataclasses import dataclass

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
BOOLEAN = BooleanType()
COUNT = LongType()
MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(28, 2)
DATE = DateType()
TIMESTAMP = TimestampNTZType()

STATUS_COLUMN = "rewards_receipt_status"
ACCEPTED = "FINISHED"
REJECTED = "REJECTED"
FLAGGED = "FLAGGED"
# Receipts in these statuses have not been processed, so totals are not required yet.
PENDING_STATUSES = ("SUBMITTED", "PENDING")

ID_PATH = "_id.$oid"
ITEM_LIST_PATH = "rewardsReceiptItemList"


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


@dataclass(frozen=True)
class Field:
    """A typed column and the dotted, case-sensitive JSON path that it is loaded from."""

    name: str
    path: str
    type: DataType = TEXT


@dataclass(frozen=True)
class Table:
    """A warehouse table. The first field is the id of the entity that each row belongs to."""

    name: str
    fields: tuple[Field, ...]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def id_column(self) -> str:
        return self.fields[0].name

    @property
    def schema(self) -> StructType:
        return _build_schema(**{field.name: field.type for field in self.fields})

    def pick(self, *names: str) -> tuple[Field, ...]:
        """Return the fields with the given column names, in the order given."""
        fields_by_name = {field.name: field for field in self.fields}
        return tuple(fields_by_name[name] for name in names)


USERS = Table(
    "users",
    (
        Field("user_id", ID_PATH),
        Field("active", "active", BOOLEAN),
        Field("created_date", "createdDate.$date", TIMESTAMP),
        Field("last_login", "lastLogin.$date", TIMESTAMP),
        Field("role", "role"),
        Field("sign_up_source", "signUpSource"),
        Field("state", "state"),
    ),
)

BRANDS = Table(
    "brands",
    (
        Field("brand_id", ID_PATH),
        Field("barcode", "barcode"),
        Field("brand_code", "brandCode"),
        Field("category", "category"),
        Field("category_code", "categoryCode"),
        Field("cpg_id", "cpg.$id.$oid"),
        Field("cpg_ref", "cpg.$ref"),
        Field("name", "name"),
        Field("top_brand", "topBrand", BOOLEAN),
    ),
)

RECEIPT_ID = Field("receipt_id", ID_PATH)

RECEIPTS = Table(
    "receipts",
    (
        RECEIPT_ID,
        Field("bonus_points_earned", "bonusPointsEarned", MONEY),
        Field("bonus_points_reason", "bonusPointsEarnedReason"),
        Field("create_date", "createDate.$date", DATE),
        Field("date_scanned", "dateScanned.$date", DATE),
        Field("finished_date", "finishedDate.$date", DATE),
        Field("modify_date", "modifyDate.$date", DATE),
        Field("points_awarded_date", "pointsAwardedDate.$date", DATE),
        Field("points_earned", "pointsEarned", MONEY),
        Field("purchase_date", "purchaseDate.$date", DATE),
        Field("purchased_item_count", "purchasedItemCount", COUNT),
        Field(STATUS_COLUMN, "rewardsReceiptStatus"),
        Field("total_spent", "totalSpent", MONEY),
        Field("user_id", "userId"),
    ),
)

# The receipts table stores only the modification date. Ordering versions needs the full timestamp.
MODIFIED_AT = Field("modified_at", "modifyDate.$date", TIMESTAMP)

# These paths are relative to an element of a receipt's item list.
ITEM_FIELDS = (
    Field("barcode", "barcode"),
    Field("description", "description"),
    Field("final_price", "finalPrice", MONEY),
    Field("item_price", "itemPrice", MONEY),
    Field("needs_review", "needsReview", BOOLEAN),
    Field("partner_item_id", "partnerItemId"),
    Field("prevent_target_gap_points", "preventTargetGapPoints", BOOLEAN),
    Field("quantity_purchased", "quantityPurchased", COUNT),
    Field("user_flagged_barcode", "userFlaggedBarcode"),
    Field("user_flagged_new_item", "userFlaggedNewItem", BOOLEAN),
    Field("user_flagged_price", "userFlaggedPrice", MONEY),
    Field("user_flagged_quantity", "userFlaggedQuantity", COUNT),
)

RECEIPT_ITEMS = Table("receipt_items", (RECEIPT_ID, *ITEM_FIELDS))


@dataclass(frozen=True)
class Export:
    """A JSON export: its raw lines table and the tables loaded from its documents."""

    lines_table: str
    table: Table
    child_tables: tuple[Table, ...] = ()

    @property
    def name(self) -> str:
        return self.table.name

    @property
    def tables(self) -> tuple[Table, ...]:
        return (self.table, *self.child_tables)


USER_EXPORT = Export("user_docs", USERS)
BRAND_EXPORT = Export("brand_docs", BRANDS)
RECEIPT_EXPORT = Export("receipt_docs", RECEIPTS, (RECEIPT_ITEMS,))

EXPORTS = (USER_EXPORT, BRAND_EXPORT, RECEIPT_EXPORT)
TABLES = (USERS, BRANDS, RECEIPTS, RECEIPT_ITEMS)

RAW_LINES_SCHEMA = _build_schema(
    line_id=COUNT, file_name=TEXT, staged_at=TIMESTAMP, doc=TEXT
)

DECLARED_SCHEMAS = {
    **{table.name: table.schema for table in TABLES},
    **{export.lines_table: RAW_LINES_SCHEMA for export in EXPORTS},
    "brand_dictionary": _build_schema(brand_name=TEXT, added_on=DATE),
    "staged_files": _build_schema(
        file_name=TEXT, export_name=TEXT, staged_at=TIMESTAMP, payload=BinaryType()
    ),
}
