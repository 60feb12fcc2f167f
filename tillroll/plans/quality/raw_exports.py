"""Checks for keys and values in the raw exports that a load would drop or fail to cast."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode, when

from tillroll.functions.json_values import extract_array_sql, json_type, members
from tillroll.model import EXPORTS, ITEM_FIELDS, ITEM_LIST_PATH, RECEIPT_ITEMS, Export
from tillroll.operators.normalize import find_cast_failures
from tillroll.sources.documents import read_documents
from tillroll.sources.warehouse import Warehouse

__all__ = ["json_key_profile", "json_cast_failures"]


def json_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile JSON keys and value types in the exports and item lists, and flag the loaded keys."""
    source = Warehouse(spark, data_dir)
    profiles = (
        _profile_json_keys(read_documents(source, export, keep_digits=False), export)
        for export in EXPORTS
    )
    return reduce(DataFrame.unionByName, profiles)


def json_cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return export values that cannot be cast to their column's boolean, numeric or date type.

    ``item_no`` is the 1-based position in the receipt's item list, or 0 for values outside it.
    Missing paths, JSON nulls and values that are only rounded do not count as failures.
    """
    source = Warehouse(spark, data_dir)
    failures = (
        find_cast_failures(read_documents(source, export), export, ["line_id"])
        for export in EXPORTS
    )
    return reduce(DataFrame.unionByName, failures)


def _profile_json_keys(documents: DataFrame, export: Export) -> DataFrame:
    """Profile each document (position 0) together with its items, so it is parsed only once."""
    objects_sql = "array(document)"
    top_level_keys = [field.path.partition(".")[0] for field in export.table.fields]
    if RECEIPT_ITEMS in export.child_tables:
        objects_sql = f"concat({objects_sql}, coalesce({extract_array_sql('document', ITEM_LIST_PATH)}, array()))"
        top_level_keys.append(ITEM_LIST_PATH)
    source = when(col("position") == 0, export.name).otherwise(RECEIPT_ITEMS.name)
    key = col("json_key")
    is_loaded = when(col("source") == export.name, key.isin(top_level_keys)).otherwise(
        key.isin([field.path for field in ITEM_FIELDS])
    )
    return (
        documents.selectExpr(f"posexplode({objects_sql}) AS (position, object)")
        .select(
            source.alias("source"),
            explode(members("object")).alias("json_key", "value"),
        )
        .groupBy("source", "json_key", json_type("value").alias("json_type"))
        .agg(count("*").alias("n_values"))
        .withColumn("is_loaded", is_loaded)
    )
