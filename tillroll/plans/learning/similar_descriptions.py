"""Fuzzy-match misspelled item descriptions to catalogued products."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillroll.functions.text import has_text
from tillroll.operators.joins import distinct_keys
from tillroll.operators.similarity import find_near_duplicates
from tillroll.plans.cleansing.item_brands import count_item_descriptions
from tillroll.sources.warehouse import read_tables

__all__ = ["match_similar_descriptions"]


def match_similar_descriptions(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.8
) -> DataFrame:
    """Suggest catalogued products for unknown descriptions that are near-duplicates of known ones.

    A cleaned description is known if any of its items has a catalogued barcode; the smallest such
    barcode is suggested. ``similarity`` is the exact Jaccard similarity of character trigrams.
    The expected false negative rate is below 1 in 500 for pairs that meet ``threshold``.
    """
    items, brands = read_tables(spark, data_dir, "receipt_items", "brands")
    catalogue_barcodes = distinct_keys(brands, "barcode").withColumn(
        "tag", col("barcode")
    )
    description_counts = count_item_descriptions(
        items.where(has_text("description")), catalogue_barcodes
    )
    texts = description_counts.groupBy("text").agg(F.min("tag").alias("tag"))
    return find_near_duplicates(texts, threshold).selectExpr(
        "text AS description",
        "tagged_text AS known_description",
        "similarity",
        "tag AS barcode",
    )
