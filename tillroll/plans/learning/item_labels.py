"""Train brand and category classifiers on the descriptions of catalogued items.

Each distinct cleaned description is one example, labeled with the most frequent catalogue label of
its items. 20% of the labeled examples are held out for evaluation. Each job writes ``_rules``,
``_predictions`` and ``_metrics`` tables under its own prefix.
"""

import logging
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    isnotnull,
    lit,
    when,
    xxhash64,
)

from tillroll.functions.numbers import ratio
from tillroll.functions.text import has_text
from tillroll.operators.choosing import get_mode_per_key
from tillroll.operators.decision_list import learn_rules, with_predictions
from tillroll.operators.percentiles import exact_percentile
from tillroll.plans.cleansing.item_brands import (
    get_catalogue_names,
    count_item_descriptions,
)
from tillroll.sources.scratch import materialize_with_count
from tillroll.sources.warehouse import Warehouse, read_tables

__all__ = ["learn_item_category", "learn_item_brand"]

log = logging.getLogger(__name__)

HOLDOUT_FRACTION = 0.2


def learn_item_category(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Predict a product category for each description, using only its words as features.

    Descriptions with no known words fall back to the most frequent category. Holdout accuracy is
    written to ``item_category_metrics``.
    """
    items, brands = read_tables(spark, data_dir, "receipt_items", "brands")
    examples = _build_examples(
        items, brands.groupBy("barcode").agg(F.max("category").alias("label"))
    )
    label_counts = _get_training_set(examples).groupBy("label").count()
    majority_label = (
        label_counts.orderBy(desc("count"), "label").limit(1).select("label").scalar()
    )
    target = Warehouse.for_output(spark, output_dir)
    return _train_and_predict(
        examples, coalesce("prediction", majority_label), target, "category"
    )


def learn_item_brand(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    min_confidence: float = 0.55,
) -> DataFrame:
    """Predict a brand for each description without a dictionary, or null if confidence is low.

    Raising ``min_confidence`` trades coverage for precision; ``item_brand_metrics`` reports both.
    """
    items, brands = read_tables(spark, data_dir, "receipt_items", "brands")
    examples = _build_examples(
        items, get_catalogue_names(brands).withColumnRenamed("name", "label")
    )
    confident_prediction = when(col("confidence") >= min_confidence, col("prediction"))
    return _train_and_predict(
        examples, confident_prediction, Warehouse.for_output(spark, output_dir), "brand"
    )


def _build_examples(items: DataFrame, labels: DataFrame) -> DataFrame:
    """Build one example per cleaned ``text``, with a nullable ``label`` and a ``held_out`` flag."""
    label_counts = count_item_descriptions(items.where(has_text("description")), labels)
    texts = get_mode_per_key(label_counts, "text", "label", "n_items").select(
        "text", "label"
    )
    texts, n_labeled = materialize_with_count(texts, "texts", count("label"))
    return texts.withColumn("held_out", _is_held_out(texts, n_labeled))


def _is_held_out(texts: DataFrame, n_labeled: int) -> Column:
    """Flag the labeled texts with the smallest hashes, for a deterministic, exact-size holdout."""
    n_held_out = round(HOLDOUT_FRACTION * n_labeled)
    if n_held_out == 0:
        return lit(False)
    text_hash = when(isnotnull("label"), xxhash64("text"))
    cutoff_percentile = (n_held_out - 0.5) / (n_labeled - 1)
    cutoff = exact_percentile(
        texts.select(text_hash.alias("draw")), "draw", cutoff_percentile
    )
    return coalesce(text_hash <= math.floor(cutoff), lit(False))


def _get_training_set(examples: DataFrame) -> DataFrame:
    return examples.where("label IS NOT NULL AND NOT held_out")


def _train_and_predict(
    examples: DataFrame, prediction_expr: Column, target: Warehouse, label_name: str
) -> DataFrame:
    rules = target.replace(
        f"item_{label_name}_rules", learn_rules(_get_training_set(examples))
    )
    label_col = f"known_{label_name}"
    prediction_col = f"predicted_{label_name}"
    predictions = with_predictions(examples, rules).select(
        col("text").alias("description"),
        col("label").alias(label_col),
        "held_out",
        prediction_expr.alias(prediction_col),
    )
    predictions = target.replace(f"item_{label_name}_predictions", predictions)

    n_correct = count_if(col(prediction_col) == col(label_col))
    metrics = predictions.where("held_out").agg(
        count("*").alias("n_held_out"),
        ratio(count(prediction_col), count("*")).alias("coverage"),
        ratio(n_correct, count(prediction_col)).alias("precision"),
        ratio(n_correct, count("*")).alias("accuracy"),
    )
    metrics = target.replace(f"item_{label_name}_metrics", metrics)
    log.info("%s model on held-out rows: %s", label_name, metrics.first().asDict())
    return predictions
