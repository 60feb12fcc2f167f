"""Standard barcode rankings, excluding placeholder barcodes that do not identify a product."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_distinct, isnull, row_number

from tillroll.functions.barcodes import PLACEHOLDER_BARCODES
from tillroll.operators.joins import salted_join
from tillroll.operators.ranking import ranking_order, top_k
from tillroll.operators.reshaping import union_with_label
from tillroll.options import as_string_list
from tillroll.plans.reports.new_users import NEW_USER_MONTHS, get_new_user_receipts
from tillroll.plans.reports.top_barcodes import in_previous_month, in_latest_month
from tillroll.sources.scratch import materialize
from tillroll.sources.warehouse import read_tables

__all__ = ["rankings_without_placeholders"]


def rankings_without_placeholders(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 5,
    months: int = NEW_USER_MONTHS,
    placeholders: Sequence[str] = PLACEHOLDER_BARCODES,
) -> DataFrame:
    """Return the top non-placeholder barcodes for the latest month, previous month and new users.

    All three rankings are counted in a single pass without the text columns. Descriptions and brand
    names are then looked up for the top ``3 * k`` rows, so only those rows are broadcast.
    """
    users, brands, receipts, items = read_tables(
        spark, data_dir, "users", "brands", "receipts", "receipt_items"
    )
    segments = {
        "recent_month": receipts.where(in_latest_month(receipts)).select("receipt_id"),
        "previous_month": receipts.where(in_previous_month(receipts)).select(
            "receipt_id"
        ),
        "new_users": get_new_user_receipts(users, receipts, months).select(
            "receipt_id"
        ),
    }
    segment_receipts = materialize(
        union_with_label("ranking", segments).distinct(), "ranked-receipts"
    )
    products = items.where(
        isnull("barcode") | ~col("barcode").isin(as_string_list(placeholders))
    )

    lines = salted_join(
        products.select("receipt_id", "barcode"), segment_receipts, "receipt_id"
    )
    counts = lines.groupBy("ranking", "barcode").agg(
        count_distinct("receipt_id").alias("n")
    )
    counts = materialize(counts, "ranked-barcodes")
    segment_counts = {
        name: counts.where(col("ranking") == name).drop("ranking") for name in segments
    }
    top_barcodes = union_with_label(
        "ranking",
        {
            name: top_k(segment_counts[name], "n", k, "barcode")
            for name in segment_counts
        },
    )
    rank = row_number().over(
        Window.partitionBy("ranking").orderBy(*ranking_order("n", "barcode"))
    )
    top_barcodes = materialize(
        top_barcodes.withColumn("barcode_rank", rank.cast("bigint")), "winners"
    )

    lookup_keys = broadcast(
        top_barcodes.selectExpr("ranking AS won", "barcode_rank", "barcode AS winner")
    )
    matched_items = products.join(lookup_keys, col("barcode").eqNullSafe(col("winner")))
    matched_items = matched_items.select(
        "receipt_id", "won", "barcode_rank", "description"
    )
    descriptions = salted_join(matched_items, segment_receipts, "receipt_id").where(
        "won = ranking"
    )
    brand_names = brands.join(lookup_keys, col("barcode") == col("winner"))
    labels = (
        descriptions.unionByName(brand_names, allowMissingColumns=True)
        .groupBy(col("won").alias("ranking"), "barcode_rank")
        .agg(
            F.max("description").alias("description"), F.max("name").alias("brand_name")
        )
    )
    return top_barcodes.join(broadcast(labels), ["ranking", "barcode_rank"]).selectExpr(
        "ranking",
        "barcode_rank",
        "barcode",
        "description",
        "brand_name",
        "n AS n_receipts",
    )
