"""Detect anomalous receipts and score receipts for manual review."""

import logging

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    exp,
    expr,
    isnotnull,
    isnull,
    lit,
    ln,
    regr_intercept,
    regr_slope,
    sqrt,
    when,
)

from tillroll.functions.barcodes import PLACEHOLDER_BARCODES
from tillroll.functions.dates import latest_scan_month
from tillroll.model import ACCEPTED, FLAGGED, REJECTED, STATUS_COLUMN
from tillroll.sources.scratch import cached, materialize
from tillroll.sources.warehouse import Warehouse, read_table, read_tables

__all__ = ["learn_spend_count_misfits", "learn_receipt_review_score"]

log = logging.getLogger(__name__)

# A log-scale residual standard error below this is floating-point noise around a perfect fit.
PERFECT_FIT_TOLERANCE = 1e-12

# Feature expressions for the review score and their binarization thresholds. The model sees only
# which thresholds a receipt exceeds, so there are at most 116,640 distinct feature vectors.
FEATURE_THRESHOLDS = {
    "datediff(purchase_date, date_scanned)": (0,),
    "datediff(date_scanned, purchase_date)": (3, 7, 14, 30),
    "total_spent": (0, 50, 200, 500, 1000),
    "n_lines": (0, 10, 40),
    "n_placeholders / n_lines": (0, 0.2, 0.4, 0.6, 0.8),
    "n_without_barcode / n_lines": (0, 0.5),
    "n_queried / n_lines": (0, 0.5),
    "n_new_products / n_lines": (0, 0.3),
    "abs(total_spent - item_spend)": (0, 10),
}


def learn_spend_count_misfits(
    spark: SparkSession, data_dir: str, *, max_z_score: float = 3.0
) -> DataFrame:
    """Return receipts whose spend is unusually high or low for their item count.

    Log spend is regressed on log item count by least squares, over all receipts where spend and
    count are positive. ``z_score`` is a receipt's residual divided by the residual standard error.
    """
    receipts = (
        read_table(spark, data_dir, "receipts")
        .where("total_spent > 0 AND purchased_item_count > 0")
        .select("receipt_id", "purchased_item_count", "total_spent")
    )
    y = ln("total_spent")
    x = ln("purchased_item_count")
    slope_expr = when(F.min(x) < F.max(x), regr_slope(y, x))
    slope, intercept = receipts.agg(slope_expr, regr_intercept(y, x)).first()
    fitted = lit(intercept).cast("double") + lit(slope).cast("double") * x

    # Sum the residuals in a second pass to avoid catastrophic cancellation in the one-pass formula.
    degrees_of_freedom = when(count("*") > 2, count("*") - 2)
    (std_error,) = receipts.agg(
        sqrt(F.sum((y - fitted) ** 2) / degrees_of_freedom)
    ).first()
    valid_std_error = (
        std_error if std_error and std_error > PERFECT_FIT_TOLERANCE else None
    )
    z_score = (y - fitted) / lit(valid_std_error).cast("double")
    scored = receipts.withColumns({"expected_spend": exp(fitted), "z_score": z_score})
    return scored.where(F.abs("z_score") > max_z_score)


def learn_receipt_review_score(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Predict the probability that each receipt in the latest month is rejected or flagged.

    A logistic regression is trained on labeled receipts from all earlier months, using only
    features available at scan time. Scores are written to ``review_scores``, and their ROC AUC
    to ``review_score_metrics``.
    """
    receipts, items = read_tables(spark, data_dir, "receipts", "receipt_items")
    features = materialize(_build_features(receipts, items), "review-cases")
    scored = _fit_and_score(
        features.where("is_latest"),
        features.where("NOT is_latest AND label IS NOT NULL"),
    )

    target = Warehouse.for_output(spark, output_dir)
    scores = target.replace(
        "review_scores", scored.select("receipt_id", "label", "score")
    )
    target.replace("review_score_metrics", _metrics(scores.where(isnotnull("label"))))
    return scores


def _build_features(receipts: DataFrame, items: DataFrame) -> DataFrame:
    """Build ``label``, ``features`` and ``is_latest`` for each receipt id with a scan date."""
    status = col(STATUS_COLUMN)
    label = when(status.isin(REJECTED, FLAGGED), 1).when(status == ACCEPTED, 0)
    headers = receipts.groupBy("receipt_id").agg(
        F.max(label).alias("label"),
        *(
            F.max(name).alias(name)
            for name in ("date_scanned", "purchase_date", "total_spent")
        ),
    )
    item_stats = items.groupBy("receipt_id").agg(
        count("*").alias("n_lines"),
        count_if(col("barcode").isin(*PLACEHOLDER_BARCODES)).alias("n_placeholders"),
        count_if(isnull("barcode")).alias("n_without_barcode"),
        count_if("needs_review").alias("n_queried"),
        count_if("user_flagged_new_item").alias("n_new_products"),
        F.sum("final_price").alias("item_spend"),
    )
    indicators = (
        f"if({feature} > {threshold}, 1, 0)"
        for feature, thresholds in FEATURE_THRESHOLDS.items()
        for threshold in thresholds
    )
    return (
        headers.dropna(subset=["receipt_id", "date_scanned"])
        .join(item_stats, "receipt_id", "left")
        .select(
            "receipt_id",
            "label",
            expr(f"array({', '.join(indicators)})").alias("features"),
            (col("date_scanned") >= latest_scan_month(receipts)).alias("is_latest"),
        )
    )


def _fit_and_score(scoring_set: DataFrame, training_set: DataFrame) -> DataFrame:
    """Fit a logistic regression on ``training_set`` and add a ``score`` to ``scoring_set``.

    Training on distinct (features, label) rows weighted by count is equivalent to training on all
    receipts, and ``FEATURE_THRESHOLDS`` bounds the number of such rows. A single sorted partition
    fixes the summation order, so scores are bit-for-bit reproducible.
    """
    weighted_examples = (
        training_set.groupBy("features", "label")
        .count()
        .repartition(1)
        .sortWithinPartitions("features", "label")
        .withColumn("features", array_to_vector(col("features")))
    )
    with cached(weighted_examples):
        n_positive, n_total = weighted_examples.selectExpr(
            "sum(label * count)", "sum(count)"
        ).first()
        if n_positive in (None, 0, n_total):
            return scoring_set.withColumn(
                "score", lit(n_positive / n_total if n_total else 0.5)
            )
        model = LogisticRegression(weightCol="count", regParam=1e-3, tol=1e-5).fit(
            weighted_examples
        )
    terms = (
        f"features[{index}] * {weight}D"
        for index, weight in enumerate(model.coefficients)
    )
    log_odds = model.intercept + expr(" + ".join(terms))
    return scoring_set.withColumn("score", 1 / (1 + exp(-log_odds)))


def _metrics(labeled: DataFrame) -> DataFrame:
    counts = labeled.agg(
        count("*").alias("n_labeled"), F.sum("label").alias("n_positive")
    )
    n_labeled, n_positive = counts.first()
    auc = None
    if n_positive not in (None, 0, n_labeled):
        auc = BinaryClassificationEvaluator(
            rawPredictionCol="score", numBins=0
        ).evaluate(labeled)
    log.info(
        "review score on %d decided receipts: area under the ROC curve %s",
        n_labeled,
        auc,
    )
    return counts.withColumn("area_under_roc", lit(auc).cast("double"))
