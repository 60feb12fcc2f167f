"""A text classifier that stores its model as a table so it can scale to millions of labels.

The model is a decision list (Yarowsky, 1994). Each feature (``cue``), either a word or a leading
n-gram, has a rule with its most frequent label and a confidence score. The highest-confidence rule
determines the prediction. Training is an aggregation and prediction a join; both are deterministic.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    floor,
    inline,
    lit,
    struct,
    try_divide,
    xxhash64,
)

from tillroll.functions.text import leading_words, words
from tillroll.operators.choosing import weighted_mode
from tillroll.operators.joins import salted_join
from tillroll.sources.scratch import materialize

ANY_POSITION = 0
PREFIX_LENGTHS = (1, 2, 3, 4)

# Sum agreement as fixed-point integers so the result does not depend on summation order.
AGREEMENT_SCALE = 1_000_000


def learn_rules(examples_df: DataFrame) -> DataFrame:
    """Learn ``cue``, ``label`` and ``confidence`` from rows of cleaned ``text`` and ``label``.

    Confidence is ``n_votes / (n_examples + doubt)``, where ``doubt`` is a smoothing term estimated
    per feature type from how often two examples that share a feature have different labels. One
    example can therefore be enough for a first word, which is usually a brand, but not for a word
    like "mint".
    """
    label_counts_df = (
        _extract_features(examples_df, "label").groupBy("kind", "cue", "label").count()
    )
    label_count = col("count")
    feature_stats_df = label_counts_df.groupBy("kind", "cue").agg(
        weighted_mode("label", "count").alias("label"),
        F.max(label_count).alias("n_votes"),
        F.sum(label_count).alias("n_examples"),
        F.sum(label_count.cast("decimal(18,0)") * (label_count - 1))
        .cast("double")
        .alias("agreeing_pairs"),
    )
    feature_stats_df = materialize(feature_stats_df, "cues")

    n_examples = col("n_examples")
    agreement = try_divide(col("agreeing_pairs") / n_examples, n_examples - 1)
    n_agreeing = (
        coalesce(F.sum(floor(agreement * AGREEMENT_SCALE)), lit(0)) / AGREEMENT_SCALE
    )
    disagreement_odds = (count(agreement) - n_agreeing + 1) / (n_agreeing + 1)
    smoothing_df = feature_stats_df.groupBy("kind").agg(
        disagreement_odds.alias("doubt")
    )

    confidence = col("n_votes") / (n_examples + col("doubt"))
    # Safe to broadcast: there is one row per feature type, five in total.
    rules_df = feature_stats_df.join(broadcast(smoothing_df), "kind")
    return rules_df.select("cue", "label", confidence.alias("confidence"))


def with_predictions(texts_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Add ``prediction`` and ``confidence`` to distinct cleaned texts; null if no rule matches."""
    text_id = xxhash64("text").alias("_text_id")
    features_df = _extract_features(texts_df.select("text", text_id), "_text_id").drop(
        "kind"
    )
    predictions_df = (
        salted_join(features_df, rules_df, "cue")
        .groupBy("_text_id")
        .agg(F.max(struct("confidence", "label")).alias("rule"))
        .select("_text_id", col("rule.label").alias("prediction"), "rule.confidence")
    )
    return (
        texts_df.select("*", text_id)
        .join(predictions_df, "_text_id", "left")
        .drop("_text_id")
    )


def _extract_features(texts_df: DataFrame, passthrough_column: str) -> DataFrame:
    """Return one row per text and feature. Features are hashed to avoid shuffling the text."""
    word_features_df = texts_df.select(
        passthrough_column,
        lit(ANY_POSITION).alias("kind"),
        explode(array_distinct(words("text"))).alias("cue"),
    )
    prefixes = (
        struct(lit(n).alias("kind"), leading_words("text", n).alias("cue"))
        for n in PREFIX_LENGTHS
    )
    prefix_features_df = texts_df.select(passthrough_column, inline(array(*prefixes)))
    return word_features_df.unionByName(prefix_features_df).withColumn(
        "cue", xxhash64("kind", "cue")
    )
