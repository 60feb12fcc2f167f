"""Standardize descriptions that differ only in case or whitespace."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from tillroll.functions.text import cleaned, has_text
from tillroll.model import RECEIPT_ITEMS
from tillroll.operators.choosing import weighted_mode
from tillroll.operators.joins import salted_join
from tillroll.sources.warehouse import Warehouse, read_table

__all__ = ["standardize_descriptions"]


def standardize_descriptions(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Replace each item description with its most frequent variant and return the mapping.

    The mapping is written to ``description_spellings``, and all items to
    ``receipt_items_standardized``. Null and blank descriptions are left unchanged.
    """
    items = read_table(spark, data_dir, "receipt_items")
    key = cleaned("description").alias("cleaned_description")
    variant_counts = items.where(has_text("description")).groupBy("description").count()
    mapping = variant_counts.groupBy(key).agg(
        weighted_mode("description", "count").alias("standard_description"),
        count("*").alias("n_spellings"),
        F.sum("count").alias("n_items"),
    )
    target = Warehouse.for_output(spark, output_dir)
    mapping = target.replace("description_spellings", mapping)

    lookup = mapping.select("cleaned_description", "standard_description")
    standardized = (
        salted_join(items.select("*", key), lookup, "cleaned_description", "left")
        .withColumn("description", coalesce("standard_description", "description"))
        .select(*items.columns)
    )
    target.replace("receipt_items_standardized", standardized, RECEIPT_ITEMS.schema)
    return mapping
