"""Referential integrity checks: users to receipts, receipts to items, and brands to items."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import checks
from tillroll.operators.reshaping import union_with_label
from tillroll.sources.warehouse import read_tables

__all__ = [
    "orphan_user_ids",
    "unmatched_barcodes",
    "unmatched_items",
    "relationship_profile",
]


def orphan_user_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user ids on receipts that have no match in the users table, including null."""
    receipts, users = read_tables(spark, data_dir, "receipts", "users")
    return checks.find_orphan_keys(receipts, users, "user_id")


def unmatched_barcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line item barcodes that have no match in the catalogue, including null."""
    items, brands = read_tables(spark, data_dir, "receipt_items", "brands")
    return checks.find_orphan_keys(items, brands, "barcode")


def unmatched_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line items with a non-null barcode that has no match in the catalogue."""
    items, brands = read_tables(spark, data_dir, "receipt_items", "brands")
    return checks.orphan_rows(items, brands, "barcode")


def relationship_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile one-to-many relationships: duplicate and childless parents, orphans, max fan-out."""
    users, brands, receipts, items = read_tables(
        spark, data_dir, "users", "brands", "receipts", "receipt_items"
    )
    profiles = {
        "users_receipts": checks.profile_relationship(users, receipts, "user_id"),
        "receipts_items": checks.profile_relationship(receipts, items, "receipt_id"),
        "brands_items": checks.profile_relationship(brands, items, "barcode"),
    }
    return union_with_label("link", profiles)
