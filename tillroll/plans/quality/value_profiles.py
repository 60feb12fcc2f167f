"""Column value profiling for the warehouse tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, hll_sketch_estimate, isnotnull, when

from tillroll.functions.barcodes import barcode_format
from tillroll.functions.sketches import distinct_sketch
from tillroll.functions.text import case_style
from tillroll.model import MONEY_TOTAL, TABLES
from tillroll.operators.reshaping import unpivot_columns, union_with_label
from tillroll.sources.warehouse import read_table

__all__ = [
    "barcode_format_profile",
    "description_case_profile",
    "price_difference_profile",
    "approx_column_profile",
]


def barcode_format_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count numeric, non-numeric and missing barcodes in the catalogue and on line items."""
    barcode_counts = {
        name: read_table(spark, data_dir, name).groupBy("barcode").count()
        for name in ("brands", "receipt_items")
    }
    return (
        union_with_label("table_name", barcode_counts)
        .groupBy("table_name", barcode_format().alias("format"))
        .agg(F.sum("count").alias("n_rows"), count("barcode").alias("n_values"))
    )


def description_case_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count item descriptions by case style: upper, lower, mixed or no letters."""
    items = read_table(spark, data_dir, "receipt_items").where(isnotnull("description"))
    return items.groupBy(case_style("description").alias("case_style")).agg(
        count("*").alias("n_rows")
    )


def price_difference_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often and by how much a line item's final price differs from its list price."""
    difference = col("final_price") - col("item_price")
    relation = (
        when(difference == 0, "equal")
        .when(difference < 0, "final_lower")
        .when(difference > 0, "final_higher")
        .when(isnotnull("item_price"), "final_missing")
        .when(isnotnull("final_price"), "item_missing")
        .otherwise("both_missing")
    )
    items = read_table(spark, data_dir, "receipt_items")
    return items.groupBy(relation.alias("relation")).agg(
        count("*").alias("n_items"),
        F.sum(difference).cast(MONEY_TOTAL).alias("total_difference"),
        F.max(F.abs(difference)).cast(MONEY_TOTAL).alias("max_difference"),
    )


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact null counts and approximate distinct counts for every column of the four tables.

    Each table is scanned once, and only fixed-size sketches are shuffled.
    """
    profiles = {
        t.name: _profile_columns(read_table(spark, data_dir, t.name)) for t in TABLES
    }
    return union_with_label("table_name", profiles)


def _profile_columns(df: DataFrame) -> DataFrame:
    metrics = {
        column: {
            "n_present": count(column),
            "approx_distinct": hll_sketch_estimate(distinct_sketch(column)),
        }
        for column in df.columns
    }
    profile = df.select(
        count("*").alias("n_rows"), unpivot_columns("column_name", metrics)
    )
    return profile.selectExpr(
        "column_name", "n_rows", "n_rows - n_present AS n_missing", "approx_distinct"
    )
