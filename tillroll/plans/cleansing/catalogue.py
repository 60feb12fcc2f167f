"""Backfill missing entries and attributes in the brand catalogue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    when,
)

from tillroll.functions.barcodes import is_product_barcode
from tillroll.functions.text import cleaned, words
from tillroll.model import BRANDS, MONEY_TOTAL
from tillroll.operators.choosing import get_mode_per_key, weighted_mode
from tillroll.operators.joins import salted_join, distinct_keys, find_unmatched_groups
from tillroll.operators.name_matching import (
    MAX_NAME_WORDS,
    can_broadcast_dictionary,
    with_longest_prefix_match,
)
from tillroll.operators.ranking import ranking_order, with_global_row_number
from tillroll.plans.cleansing.item_brands import (
    count_item_descriptions,
    get_dictionary_names,
)
from tillroll.sizing import fits_broadcast
from tillroll.sources.scratch import materialize
from tillroll.sources.warehouse import Warehouse, read_table, read_tables

__all__ = [
    "brand_labeling_worklist",
    "expand_brand_catalogue",
    "category_code_backfill",
    "shared_barcode_owners",
]


def brand_labeling_worklist(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Assign each valid, uncatalogued barcode a ``priority`` by descending receipt count.

    The result is written to ``brand_labeling_worklist``.
    """
    items, brands = read_tables(spark, data_dir, "receipt_items", "brands")
    products = items.where(is_product_barcode())
    description_totals = products.groupBy(
        "barcode", cleaned("description").alias("text")
    ).agg(count("*").alias("n"), F.sum("final_price").alias("spend"))
    totals = description_totals.groupBy("barcode").agg(
        F.sum("n").alias("n_items"),
        F.sum("spend").cast(MONEY_TOTAL).alias("total_spend"),
        weighted_mode("text", "n").alias("top_description"),
    )
    receipt_counts = products.groupBy("barcode").agg(
        count_distinct("receipt_id").alias("n_receipts")
    )
    uncatalogued = find_unmatched_groups(
        totals.join(receipt_counts, "barcode"), brands, "barcode"
    ).select("barcode", "n_items", "n_receipts", "total_spend", "top_description")
    worklist = with_global_row_number(
        uncatalogued, ranking_order("n_receipts", "barcode"), "priority"
    )
    return Warehouse.for_output(spark, output_dir).replace(
        "brand_labeling_worklist", worklist
    )


def expand_brand_catalogue(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Create entries for uncatalogued barcodes whose descriptions start with a known brand name.

    Each barcode gets the dictionary name matched by the most items. The new entries are written
    to ``brand_additions`` and returned. The expanded catalogue is written to ``brands_expanded``.
    """
    items, brands, dictionary = read_tables(
        spark, data_dir, "receipt_items", "brands", "brand_dictionary"
    )
    target = Warehouse.for_output(spark, output_dir)
    additions = target.replace(
        "brand_additions", find_catalogue_additions(items, brands, dictionary)
    )
    expanded = brands.unionByName(
        additions.select("barcode", "name"), allowMissingColumns=True
    )
    target.replace("brands_expanded", expanded, BRANDS.schema)
    return additions


def category_code_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all catalogue entries, filling null category codes with the mode for the category."""
    columns = ("brand_id", "barcode", "category", "category_code")
    entries = read_table(spark, data_dir, "brands").select(*columns)
    mode_codes = get_mode_per_key(entries, "category", "category_code").select(
        "category", col("category_code").alias("usual_code")
    )
    if not fits_broadcast(mode_codes):
        # Spark derives its size estimate from the full catalogue. Materializing lets a small
        # category lookup pass the broadcast check.
        mode_codes = materialize(mode_codes, "usual-codes")
    return salted_join(entries, mode_codes, "category", "left").selectExpr(
        "brand_id",
        "barcode",
        "category",
        "coalesce(category_code, usual_code) AS category_code",
        "category_code IS NULL AND usual_code IS NOT NULL AS was_filled",
    )


def shared_barcode_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use item descriptions to determine the owner of each barcode shared by multiple brands.

    Each item counts toward the longest candidate brand name that prefixes its description. The
    candidate with the most items is the ``owner`` and the rest are ``misattributed``. If the top
    count is tied, all candidates are ``undecided``.
    """
    brands, items = read_tables(spark, data_dir, "brands", "receipt_items")
    candidates = (
        brands.select("barcode", cleaned("name").alias("brand")).dropna().distinct()
    )
    name_lengths = collect_set(size(words("brand"))).alias("name_lengths")
    shared_barcodes = (
        candidates.groupBy("barcode")
        .agg(count("*").alias("n"), name_lengths)
        .where("n > 1")
    )
    shared_barcodes = materialize(shared_barcodes.drop("n"), "shared-barcodes")
    candidates = materialize(
        salted_join(candidates, shared_barcodes, "barcode", "left_semi"), "claims"
    )

    support = _compute_candidate_support(items, candidates, shared_barcodes)
    candidate_totals = candidates.join(support, ["barcode", "brand"], "left").fillna(
        {"n_items": 0}
    )
    candidate_totals = materialize(candidate_totals, "claim-tallies")
    support_histogram = candidate_totals.groupBy("barcode", "n_items").count()
    max_support = support_histogram.groupBy("barcode").agg(
        F.max(struct("n_items", "count")).alias("top")
    )
    ownership_status = (
        when(col("top.count") > 1, "undecided")
        .when(col("n_items") == col("top.n_items"), "owner")
        .otherwise("misattributed")
    )
    with_max_support = salted_join(candidate_totals, max_support, "barcode")
    return with_max_support.select(
        *candidate_totals.columns, ownership_status.alias("verdict")
    )


def find_catalogue_additions(
    items: DataFrame,
    brands: DataFrame,
    dictionary: DataFrame,
    max_words: int | None = MAX_NAME_WORDS,
) -> DataFrame:
    """Return the most frequent dictionary prefix match for each valid, uncatalogued barcode."""
    catalogued = distinct_keys(brands, "barcode").withColumn("catalogued", lit(True))
    products = items.where(is_product_barcode())
    names = get_dictionary_names(dictionary)
    uncatalogued = count_item_descriptions(products, catalogued).where(
        isnull("catalogued")
    )
    if not can_broadcast_dictionary(names):
        # Prefix matching reads these counts three times, so materialize to avoid recomputing them.
        uncatalogued = materialize(
            uncatalogued.drop("catalogued"), "uncatalogued-descriptions"
        )
    matches = with_longest_prefix_match(uncatalogued, "text", names, "name", max_words)
    top_matches = get_mode_per_key(matches, "barcode", "name", "n_items").where(
        isnotnull("name")
    )
    return top_matches.selectExpr("barcode", "name", "n_votes", "n_rows AS n_items")


def _compute_candidate_support(
    items: DataFrame, candidates: DataFrame, shared_barcodes: DataFrame
) -> DataFrame:
    """Compute ``n_items`` and ``total_spend`` for each (barcode, brand) pair with matching items.

    Joining on description prefixes avoids pairing each item with every candidate brand.
    """
    line_items = items.select("barcode", "description", "final_price")
    prefixes = (
        salted_join(line_items, shared_barcodes, "barcode")
        .groupBy("barcode", "description", "name_lengths")
        .agg(count("*").alias("n"), F.sum("final_price").alias("spend"))
        .withColumn("text", cleaned("description"))
        .withColumn("n_words", explode("name_lengths"))
        .withColumn("brand", expr("substring_index(text, ' ', n_words)"))
    )
    join_key = struct("barcode", "brand").alias("claim")
    keyed_prefixes = prefixes.select(join_key, "description", "n", "spend")
    return (
        salted_join(keyed_prefixes, candidates.select(join_key), "claim", "left_semi")
        .groupBy("claim.barcode", "description", "n", "spend")
        .agg(F.max("claim.brand").alias("brand"))
        .groupBy("barcode", "brand")
        .agg(
            F.sum("n").alias("n_items"),
            F.sum("spend").cast(MONEY_TOTAL).alias("total_spend"),
        )
    )
