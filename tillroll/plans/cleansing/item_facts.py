"""Build a denormalized line item fact table that can be aggregated without double counting."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.choosing import deduplicate_by_max, deduplicate_by_min
from tillroll.operators.joins import salted_join
from tillroll.plans.cleansing.duplicates import get_earliest_signups
from tillroll.sources.warehouse import Warehouse, read_tables

__all__ = ["clean_item_facts"]

ITEM_COLUMNS = ("receipt_id", "barcode", "final_price", "quantity_purchased")
HEADER_COLUMNS = ("date_scanned", "rewards_receipt_status", "user_id")
BRAND_COLUMNS = ("brand_id", "brand_name", "category")


def clean_item_facts(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write ``item_facts``: one row per line item with its receipt, user and brand attributes.

    Each lookup is deduplicated first to prevent join fan-out, keeping the latest version per
    receipt, the earliest sign-up per user and the entry with the smallest id per barcode.
    """
    users, brands, receipts, items = read_tables(
        spark, data_dir, "users", "brands", "receipts", "receipt_items"
    )
    receipt_versions = receipts.select("receipt_id", "modify_date", *HEADER_COLUMNS)
    headers = deduplicate_by_max(receipt_versions, "receipt_id", ["modify_date"]).drop(
        "modify_date"
    )
    headers = salted_join(
        headers,
        get_earliest_signups(users),
        "user_id",
        "left",
        keys_from=receipt_versions,
    )
    brand_attributes = brands.withColumnRenamed("name", "brand_name").select(
        "barcode", *BRAND_COLUMNS
    )
    brand_lookup = deduplicate_by_min(brand_attributes, "barcode", ["brand_id"])

    line_items = items.select(*ITEM_COLUMNS)
    with_brand = salted_join(line_items, brand_lookup, "barcode", "left")
    facts = salted_join(with_brand, headers, "receipt_id", "left", keys_from=line_items)
    facts = facts.select(*ITEM_COLUMNS, *HEADER_COLUMNS, "user_created", *BRAND_COLUMNS)
    return Warehouse.for_output(spark, output_dir).replace("item_facts", facts)
