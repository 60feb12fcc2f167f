"""Discover new brand names in receipt item descriptions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    concat,
    count,
    count_distinct,
    explode,
    expr,
    isnotnull,
    isnull,
    length,
    lit,
    md5,
    overlay,
    posexplode,
    regexp_replace,
    sequence,
    size,
    startswith,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from tillroll.functions.text import cleaned, has_text, words
from tillroll.operators.choosing import weighted_mode
from tillroll.operators.joins import salted_join, find_unmatched_groups
from tillroll.plans.cleansing.item_brands import (
    get_catalogue_names,
    count_item_descriptions,
    get_dictionary_names,
)
from tillroll.sources.scratch import materialize
from tillroll.sources.warehouse import read_tables

__all__ = ["discover_brand_names"]

# A word used by at least this many brands is too generic to identify a brand.
MIN_BRANDS_PER_GENERIC_WORD = 2

# A name is a misspelling if another name one typo away has at least this many times as many items.
MISSPELLING_FREQUENCY_RATIO = 3

# Shorter deletion variants match by chance too often to indicate a misspelling.
MIN_VARIANT_LENGTH = 3


def discover_brand_names(
    spark: SparkSession, data_dir: str, *, min_items: int = 3, min_descriptions: int = 2
) -> DataFrame:
    """Suggest brand names missing from the catalogue and dictionary, based on unmatched items.

    A description is assumed to be a brand name followed by product words, which are learned from
    catalogued items. Everything before an unmatched item's first product word is a candidate name,
    regardless of length or format. Candidates with low support are filtered out, as are
    misspellings and abbreviations of more frequent names, and bare suffixes like "farms". The
    result includes ``n_items``, ``n_descriptions`` and an example description for manual review.
    """
    items, brands, dictionary = read_tables(
        spark, data_dir, "receipt_items", "brands", "brand_dictionary"
    )
    texts = materialize(_count_descriptions(items, brands), "described-items")
    catalogued = texts.where(isnotnull("name"))
    candidates = _extract_candidate_names(
        texts.where(isnull("name")), _find_product_words(catalogued)
    )
    candidates = materialize(candidates, "name-candidates")

    known_names = brands.select(cleaned("name").alias("name")).unionByName(
        get_dictionary_names(dictionary)
    )
    name_counts = candidates.unionByName(catalogued, allowMissingColumns=True)
    excluded = known_names.unionByName(_find_misspellings(name_counts)).unionByName(
        _find_suffix_only_names(candidates, known_names)
    )
    has_min_support = (col("n_items") >= min_items) & (
        col("n_descriptions") >= min_descriptions
    )
    suggestions = find_unmatched_groups(
        candidates.where(has_min_support), excluded, "name"
    )
    return suggestions.withColumnRenamed("name", "brand_name")


def _count_descriptions(items: DataFrame, brands: DataFrame) -> DataFrame:
    """Count items by cleaned ``text`` and catalogue ``name`` (null for unmatched items)."""
    counts = count_item_descriptions(
        items.where(has_text("description")), get_catalogue_names(brands)
    )
    return counts.groupBy("text", "name").agg(F.sum("n_items").alias("n_items"))


def _find_product_words(catalogued: DataFrame) -> DataFrame:
    """Return words that follow the brand name in the descriptions of multiple brands."""
    text_after_name = substring("text", length("name") + 2, length("text"))
    brand_prefixed = catalogued.where(startswith("text", concat("name", lit(" "))))
    return _find_generic_words(
        brand_prefixed.withColumn("rest", text_after_name), words("rest")
    )


def _find_generic_words(df: DataFrame, tokens: Column) -> DataFrame:
    return (
        df.select("name", explode(tokens).alias("word"))
        .groupBy("word")
        .agg(count_distinct("name").alias("n_brands"))
        .where(col("n_brands") >= MIN_BRANDS_PER_GENERIC_WORD)
        .select("word")
    )


def _extract_candidate_names(
    unmatched: DataFrame, product_words: DataFrame
) -> DataFrame:
    """Extract the text before the first product word as ``name``, with counts and an example."""
    # Key by digest to avoid copying the full text into every exploded row.
    texts = unmatched.select("text", "n_items", unhex(md5("text")).alias("digest"))
    tokens = texts.select("digest", posexplode(words("text")).alias("place", "word"))
    name_lengths = (
        salted_join(tokens, product_words, "word")
        .groupBy("digest")
        .agg(F.min("place").alias("n_words"))
    )
    return (
        texts.join(name_lengths.where("n_words > 0"), "digest")
        .withColumn("name", expr("substring_index(text, ' ', n_words)"))
        .groupBy("name")
        .agg(
            F.sum("n_items").alias("n_items"),
            count("*").alias("n_descriptions"),
            weighted_mode("text", "n_items").alias("example_description"),
        )
    )


def _find_suffix_only_names(candidates: DataFrame, known_names: DataFrame) -> DataFrame:
    """Return candidates whose words all occur after the first word in multiple known names."""
    suffixes = _find_generic_words(
        known_names, F.slice(words("name"), 2, size(words("name")))
    )
    name_words = candidates.select("name", explode(words("name")).alias("word"))
    counts = (
        salted_join(name_words, suffixes, "word", "left_semi").groupBy("name").count()
    )
    return counts.where(col("count") == size(words("name"))).select("name")


def _find_misspellings(name_counts: DataFrame) -> DataFrame:
    """Return names that differ from a much more frequent name by one typo or omitted vowels.

    Such names match after deleting one character, or the vowels, from either. Grouping by these
    deletion variants finds each name's most frequent neighbor without pairwise comparisons.
    """
    variants = (
        name_counts.groupBy("name")
        .agg(F.sum("n_items").alias("n_items"))
        .withColumn("form", _deletion_variant_hashes("name"))
    )
    max_counts = variants.groupBy("form").agg(F.max("n_items").alias("most_items"))
    joined = salted_join(variants, max_counts, "form")
    return joined.where(
        col("most_items") >= MISSPELLING_FREQUENCY_RATIO * col("n_items")
    ).select("name")


def _deletion_variant_hashes(name_col: str) -> Column:
    """Explode a name into hashes of itself and its variants missing one character or inner vowels."""

    def hash_variant(variant: Column) -> Column:
        return when(length(variant) >= MIN_VARIANT_LENGTH, xxhash64(variant))

    positions = sequence(lit(1), length(name_col) + 1)
    deletion_hashes = transform(
        positions, lambda pos: hash_variant(overlay(name_col, lit(""), pos, 1))
    )
    no_vowels_hash = hash_variant(regexp_replace(name_col, "(?<=[^ ])[aeiou]", ""))
    return explode(array_append(deletion_hashes, no_vowels_hash))
