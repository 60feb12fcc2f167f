"""Periodic data quality audits that report failure rates, and the receipt review queue."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lag,
    last_day,
    lit,
    struct,
    when,
)

from tillroll.functions.dates import month_start
from tillroll.functions.numbers import ratio, sum_or_zero
from tillroll.model import MONEY_TOTAL, STATUS_COLUMN
from tillroll.operators.checks import all_null, count_duplicates
from tillroll.operators.joins import salted_join, distinct_keys, filter_by_key_range
from tillroll.operators.reshaping import unpivot_columns, union_with_label
from tillroll.options import as_string_list
from tillroll.plans.quality.findings import receipt_findings
from tillroll.plans.quality.missing_values import (
    PRODUCT_AND_PRICE_COLUMNS,
    is_processed,
)
from tillroll.sources.scratch import cached
from tillroll.sources.warehouse import Warehouse, read_tables

__all__ = [
    "quality_audit",
    "monthly_quality_trend",
    "points_at_risk",
    "receipt_review_queue",
]

DEFAULT_THRESHOLD = 0.05
MONTHLY_CHECKS = ("unknown_user", "missing_barcode", "spend_mismatch", "count_mismatch")


def quality_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    thresholds: Mapping[str, float] | None = None,
    default_threshold: float = DEFAULT_THRESHOLD,
    findings: DataFrame | None = None,
) -> DataFrame:
    """Run thirteen checks across the four tables and compare each failure rate to its threshold.

    ``thresholds`` maps check names to the maximum allowed failure rate. All results are written to
    ``quality_audit`` and failed checks to ``quality_alerts``; a failed check does not fail the job.

    Python callers can pass precomputed ``receipt_findings`` as ``findings`` to skip the joins with
    users and items. It must cover all receipts and include the status column.
    """
    tables = read_tables(
        spark, data_dir, "users", "brands", "receipts", "receipt_items"
    )
    table_checks = _build_table_checks(*tables, findings)
    max_rates = {
        name: default_threshold
        for _, checks in table_checks.values()
        for name in checks
    }
    if unknown := set(thresholds or ()) - set(max_rates):
        raise ValueError(
            f"no such checks: {sorted(unknown)}; the checks are {sorted(max_rates)}"
        )
    max_rates.update(thresholds or {})

    counts = {
        name: _count_failures(*spec, max_rates) for name, spec in table_checks.items()
    }
    failure_rate = ratio("n_failed", "n_total")
    results = union_with_label("table_name", counts).select(
        "check_name",
        "table_name",
        "n_failed",
        "n_total",
        failure_rate.alias("rate"),
        coalesce(failure_rate <= col("threshold"), lit(True)).alias("passed"),
    )
    target = Warehouse.for_output(spark, output_dir)
    audit = target.replace("quality_audit", results)
    target.replace("quality_alerts", audit.where("NOT passed").drop("passed"))
    return audit


def monthly_quality_trend(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    months: Sequence[str] | None = None,
) -> DataFrame:
    """Return four receipt failure rates per scan month, along with the previous month's rates.

    Results are written to ``quality_history``, partitioned by month. Pass ``months`` (formatted as
    ``2024-03``) to recompute only those partitions. A month that is no longer in receipts stays in
    the history, but is excluded from the result and from month-over-month comparisons.
    """
    users, receipts, items = read_tables(
        spark, data_dir, "users", "receipts", "receipt_items"
    )
    scan_month = month_start("date_scanned")
    receipts = receipts.where(isnotnull("date_scanned"))
    source_months = receipts.select(scan_month.alias("scan_month")).distinct()
    if months:
        month_starts = [
            date.fromisoformat(f"{month}-01") for month in as_string_list(months)
        ]
        in_range = col("date_scanned").between(
            min(month_starts), last_day(lit(max(month_starts)))
        )
        receipts = receipts.where(in_range & scan_month.isin(month_starts))
        items = filter_by_key_range(items, receipts, "receipt_id")

    missing_barcode = bool_or(isnull("barcode")).alias("missing_barcode")
    findings = receipt_findings(
        receipts, items, users, ["date_scanned"], [missing_barcode]
    )
    counts = findings.groupBy(scan_month.alias("scan_month")).agg(
        count("*").alias("n_total"),
        *(count_if(name).alias(name) for name in MONTHLY_CHECKS),
    )
    results = (
        counts.unpivot(
            ["scan_month", "n_total"], MONTHLY_CHECKS, "check_name", "n_failed"
        )
        .select("scan_month", "check_name", "n_failed", "n_total")
        .withColumn("rate", ratio("n_failed", "n_total"))
    )
    target = Warehouse.for_output(spark, output_dir)
    history = target.replace_partitions("quality_history", results, "scan_month")

    # There is one row per calendar month, so the broadcast and each check's window stay small.
    history = history.join(broadcast(source_months), "scan_month", "left_semi")
    window = Window.partitionBy("check_name").orderBy("scan_month")
    is_consecutive = lag("scan_month").over(window) == add_months("scan_month", -1)
    return history.withColumn(
        "previous_rate", when(is_consecutive, lag("rate").over(window))
    )


def points_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total the receipts, users and reward points affected by each of the four main data issues."""
    users, brands, receipts, items = read_tables(
        spark, data_dir, "users", "brands", "receipts", "receipt_items"
    )
    is_shared = coalesce(F.min("brand_id") != F.max("brand_id"), lit(False))
    catalogue = brands.groupBy("barcode").agg(is_shared.alias("is_shared"))
    lines = items.select("receipt_id", "barcode", "final_price", "quantity_purchased")
    lines = salted_join(lines, catalogue, "barcode", "left")
    item_aggregates = [
        bool_or(isnull("is_shared")).alias("unrecognized_item"),
        bool_or("is_shared").alias("shared_barcode"),
    ]
    findings = receipt_findings(
        receipts, lines, users, ["points_earned"], item_aggregates
    )
    causes = {
        "unrecognized_item": col("unrecognized_item"),
        "totals_mismatch": col("spend_mismatch") | col("count_mismatch"),
        "unknown_user": col("unknown_user"),
        "shared_barcode": col("shared_barcode"),
    }
    return _compute_impact_by_cause(findings, causes)


def receipt_review_queue(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Return receipts whose totals or user need fixing before points are allocated.

    They are written to ``receipts_to_review``, and all other receipts to ``receipts_passed``.
    """
    users, receipts, items = read_tables(
        spark, data_dir, "users", "receipts", "receipt_items"
    )
    findings = receipt_findings(receipts, items, users).select(
        "receipt_id",
        "user_id",
        "total_spent",
        "item_spend",
        "purchased_item_count",
        "item_count",
        "spend_mismatch",
        "count_mismatch",
        "unknown_user",
    )
    needs_review = expr("spend_mismatch OR count_mismatch OR unknown_user")
    target = Warehouse.for_output(spark, output_dir)
    with cached(findings):
        target.replace("receipts_passed", findings.where(~needs_review))
        return target.replace("receipts_to_review", findings.where(needs_review))


def _build_table_checks(
    users: DataFrame,
    brands: DataFrame,
    receipts: DataFrame,
    items: DataFrame,
    findings: DataFrame | None,
) -> dict[str, tuple[DataFrame, dict[str, Column]]]:
    """Map each table name to a DataFrame weighted by ``n_rows`` and its check aggregates."""
    if findings is None:
        findings = receipt_findings(receipts, items, users, [STATUS_COLUMN])
    unit_weight = lit(1).alias("n_rows")
    is_missing_totals = isnull("total_spent") | isnull("purchased_item_count")
    barcode_counts = items.groupBy("barcode").agg(
        count("*").alias("n_rows"),
        count_if(all_null(PRODUCT_AND_PRICE_COLUMNS)).alias("n_empty"),
    )
    known_barcodes = distinct_keys(brands, "barcode").withColumn(
        "catalogued", lit(True)
    )
    is_unmatched = isnotnull("barcode") & isnull("catalogued")
    return {
        "users": (
            users.select("*", unit_weight),
            {
                "missing_sign_up_source": count_if(isnull("sign_up_source")),
                "duplicate_user_id": count_duplicates("user_id"),
            },
        ),
        "brands": (
            brands.select("*", unit_weight),
            {
                "missing_category_code": count_if(isnull("category_code")),
                "duplicate_barcode": count_duplicates("barcode"),
            },
        ),
        "receipts": (
            findings.select("*", unit_weight),
            {
                "duplicate_receipt_id": count_duplicates("receipt_id"),
                "missing_status": count_if(isnull(STATUS_COLUMN)),
                "missing_totals": count_if(is_processed() & is_missing_totals),
                "unknown_user": count_if("unknown_user"),
                "spend_mismatch": count_if("spend_mismatch"),
                "count_mismatch": count_if("count_mismatch"),
            },
        ),
        "receipt_items": (
            barcode_counts.join(known_barcodes, "barcode", "left"),
            {
                "missing_barcode": sum_or_zero(when(isnull("barcode"), col("n_rows"))),
                "empty_item": sum_or_zero("n_empty"),
                "unmatched_barcode": sum_or_zero(when(is_unmatched, col("n_rows"))),
            },
        ),
    }


def _count_failures(
    df: DataFrame, checks: Mapping[str, Column], thresholds: Mapping[str, float]
) -> DataFrame:
    """Run all of a table's checks in a single pass and return one row per check."""
    metrics = {
        name: {"n_failed": n_failed, "threshold": lit(float(thresholds[name]))}
        for name, n_failed in checks.items()
    }
    return df.select(
        sum_or_zero("n_rows").alias("n_total"), unpivot_columns("check_name", metrics)
    )


def _compute_impact_by_cause(
    findings: DataFrame, causes: Mapping[str, Column]
) -> DataFrame:
    """Compute impact per cause, pre-aggregating by user to count distinct users in one shuffle."""
    cause_aggregates = (
        struct(
            count_if(condition).alias("receipts"),
            F.sum(when(condition, col("points_earned"))).alias("points"),
        ).alias(name)
        for name, condition in causes.items()
    )
    user_totals = findings.groupBy("user_id").agg(
        count("*").alias("n_rows"), *cause_aggregates
    )
    metrics = {
        name: {
            "n_receipts": sum_or_zero(f"{name}.receipts"),
            "n_users": count(when(col(f"{name}.receipts") > 0, col("user_id"))),
            "points": sum_or_zero(f"{name}.points").cast(MONEY_TOTAL),
        }
        for name in causes
    }
    totals = user_totals.select(
        F.sum("n_rows").alias("n_total"), unpivot_columns("cause", metrics)
    )
    return totals.withColumn("share", ratio("n_receipts", "n_total")).drop("n_total")
