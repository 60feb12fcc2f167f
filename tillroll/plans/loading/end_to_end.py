"""Run the pipeline end to end, from raw exports to the business report table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillroll.concurrency import run_concurrently
from tillroll.model import EXPORTS, MONEY_TOTAL, STATUS_COLUMN, TABLES, Export
from tillroll.operators.joins import filter_by_key_range
from tillroll.operators.normalize import extract_table_rows
from tillroll.operators.ranking import top_k
from tillroll.operators.reshaping import union_with_label
from tillroll.plans.reports.new_users import (
    get_new_user_receipts,
    aggregate_spend_per_barcode,
)
from tillroll.plans.reports.statuses import status_totals
from tillroll.plans.reports.top_barcodes import (
    in_previous_month,
    in_latest_month,
    count_receipts_per_barcode,
)
from tillroll.sources.documents import documents, land_export
from tillroll.sources.warehouse import Warehouse

__all__ = ["export_to_report"]


def export_to_report(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load the three exports into the four tables, then answer the six business questions.

    Results are written to ``business_report``. Every table is fully overwritten, so an
    interrupted job is safe to rerun.
    """
    source = Warehouse(spark, data_dir)
    target = Warehouse.for_output(spark, output_dir)

    def load_export(export: Export) -> None:
        docs = documents(land_export(source, target, export))
        for table in export.tables:
            target.replace(table.name, extract_table_rows(docs, table))

    run_concurrently(spark, load_export, EXPORTS)
    report = business_report(*(target.read(table.name) for table in TABLES))
    return target.replace("business_report", report)


def business_report(
    users: DataFrame, brands: DataFrame, receipts: DataFrame, items: DataFrame
) -> DataFrame:
    """Answer the six business questions as rows of ``question``, ``subject`` and ``measure``.

    1. Which five barcodes are on the most receipts in the latest month?
    2. Which seven barcodes are on the most receipts in the previous month?
    3. What is the average spend of accepted and of rejected receipts?
    4. How many items were purchased for each of those statuses?
    5. On which barcode did new users spend most?
    6. Which five barcodes are on the most receipts of new users?
    """

    def to_report_rows(df: DataFrame, subject_col: str, measure_col: str) -> DataFrame:
        return df.select(
            col(subject_col).alias("subject"),
            col(measure_col).cast(MONEY_TOTAL).alias("measure"),
        )

    def get_top_barcodes(totals: DataFrame, measure_col: str, k: int) -> DataFrame:
        return to_report_rows(
            top_k(totals, measure_col, k, "barcode"), "barcode", measure_col
        )

    def get_most_scanned(selected_receipts: DataFrame, k: int) -> DataFrame:
        counts = count_receipts_per_barcode(
            selected_receipts,
            filter_by_key_range(items, selected_receipts, "receipt_id"),
        )
        return get_top_barcodes(counts, "n_receipts", k)

    totals_by_status = status_totals(receipts)
    answers = {
        1: get_most_scanned(receipts.where(in_latest_month(receipts)), 5),
        2: get_most_scanned(receipts.where(in_previous_month(receipts)), 7),
        3: to_report_rows(totals_by_status, STATUS_COLUMN, "average_spend"),
        4: to_report_rows(totals_by_status, STATUS_COLUMN, "total_num_purchased_items"),
        5: get_top_barcodes(
            aggregate_spend_per_barcode(users, brands, receipts, items),
            "joined_spend",
            1,
        ),
        6: get_most_scanned(get_new_user_receipts(users, receipts), 5),
    }
    return union_with_label("question", answers)
