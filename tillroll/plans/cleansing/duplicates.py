"""Deduplicate user accounts and catalogue entries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
)

from tillroll.operators.checks import require_unique
from tillroll.operators.choosing import deduplicate_by_max, deduplicate_by_min
from tillroll.operators.graphs import connected_components
from tillroll.operators.joins import salted_join, distinct_keys
from tillroll.sources.warehouse import Warehouse, read_table

__all__ = ["dedupe_users", "consolidate_brands", "brand_entry_groups"]

MATCH_COLUMNS = ("barcode", "brand_code")


def dedupe_users(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate users by ``user_id``, keeping the entire row with the latest login.

    The result is written to ``users_deduplicated``, and rows with a null id to ``users_without_id``.
    """
    users = read_table(spark, data_dir, "users")
    target = Warehouse.for_output(spark, output_dir)
    target.replace("users_without_id", users.where(isnull("user_id")))
    accounts = deduplicate_by_max(
        users.where(isnotnull("user_id")), "user_id", ["last_login"]
    )
    return target.replace("users_deduplicated", accounts)


def consolidate_brands(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the catalogue by barcode, keeping the entire row with the smallest id.

    ``n_merged`` is the input row count per barcode. All entries with a null barcode are retained.
    The result is written to ``brands_consolidated`` and then checked for duplicate barcodes.
    """
    brands = read_table(spark, data_dir, "brands")
    n_merged = count("*").alias("n_merged")
    deduplicated = deduplicate_by_min(
        brands.where(isnotnull("barcode")), "barcode", ["brand_id"], n_merged
    )
    without_barcode = brands.where(isnull("barcode")).withColumn("n_merged", lit(1))
    target = Warehouse.for_output(spark, output_dir)
    catalogue = target.replace(
        "brands_consolidated", deduplicated.unionByName(without_barcode)
    )
    require_unique(catalogue, "barcode")
    return catalogue


def brand_entry_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group catalogue entries into connected components by shared barcode or brand code.

    ``group_id`` is the smallest ``brand_id`` in the group. Null and empty values never match.
    """
    entries = read_table(spark, data_dir, "brands").where(isnotnull("brand_id"))
    match_keys = [
        when(col(column) != "", concat(lit(f"{column}="), column))
        for column in MATCH_COLUMNS
    ]
    entry_keys = entries.select(
        col("brand_id").alias("a"), explode(array(*match_keys)).alias("link")
    )
    # Connect entries that share a key to one hub node to avoid generating all pairwise edges.
    hubs = entry_keys.groupBy("link").agg(F.min("a").alias("b"))
    edges = salted_join(entry_keys, hubs, "link").select("a", "b")

    nodes = distinct_keys(entries, "brand_id").toDF("node")
    members = connected_components(nodes, edges)
    groups = members.groupBy("component").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    grouped = salted_join(members, groups, "component")
    return grouped.select(col("node").alias("brand_id"), "group_id", "group_size")


def get_earliest_signups(users: DataFrame) -> DataFrame:
    """Return the earliest sign-up time as ``user_created`` for each account that has one."""
    signups = users.dropna(subset=["user_id", "created_date"])
    return signups.groupBy("user_id").agg(F.min("created_date").alias("user_created"))
