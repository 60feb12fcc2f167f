"""Resolve brands for line items, most of which have no matching catalogue entry."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, isnotnull, when

from tillroll.functions.text import cleaned, has_text
from tillroll.operators.joins import salted_join
from tillroll.operators.name_matching import with_longest_prefix_match
from tillroll.sources.warehouse import read_tables

__all__ = ["brand_from_description"]


def brand_from_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each line item's brand from the catalogue, falling back to its description."""
    tables = read_tables(spark, data_dir, "receipt_items", "brands", "brand_dictionary")
    return resolve_brands(*tables)


def resolve_brands(
    items: DataFrame,
    brands: DataFrame,
    dictionary: DataFrame,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Add the cleaned ``resolved_brand`` and its ``brand_source``, preserving one row per item.

    The source is ``catalogue``, ``description`` or ``none``. See ``salted_join`` for
    ``keys_from``.
    """
    text = cleaned("description")
    keys = (items if keys_from is None else keys_from).withColumn("_text", text)
    with_text = items.withColumn("_text", text)
    names = get_dictionary_names(dictionary)
    with_matches = with_longest_prefix_match(
        with_text, "_text", names, "_named", keys_from=keys
    ).drop("_text")
    labeled = salted_join(
        with_matches, get_catalogue_names(brands), "barcode", "left", keys_from=keys
    )
    source = (
        when(isnotnull("name"), "catalogue")
        .when(isnotnull("_named"), "description")
        .otherwise("none")
    )
    brand = coalesce("name", "_named").alias("resolved_brand")
    return labeled.select(*items.columns, brand, source.alias("brand_source"))


def count_item_descriptions(items: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute ``n_items`` per barcode and description, and left join ``labels`` on barcode.

    The description is returned as cleaned ``text``. Pre-aggregating means each variant of a
    product's description is shuffled and cleaned once rather than once per item. Variants that
    clean to the same text remain separate rows.
    """
    counts = items.groupBy("barcode", "description").agg(count("*").alias("n_items"))
    labeled = salted_join(counts, labels, "barcode", "left", keys_from=items)
    return labeled.withColumn("text", cleaned("description")).drop("description")


def get_catalogue_names(brands: DataFrame) -> DataFrame:
    """Return the maximum cleaned brand name as ``name`` for each barcode that has one."""
    valid_entries = brands.where(isnotnull("barcode") & has_text("name"))
    return valid_entries.groupBy("barcode").agg(F.max(cleaned("name")).alias("name"))


def get_dictionary_names(dictionary: DataFrame) -> DataFrame:
    """Return the distinct cleaned names in the manually maintained dictionary as ``name``."""
    valid_entries = dictionary.where(has_text("brand_name"))
    return valid_entries.select(cleaned("brand_name").alias("name")).distinct()
