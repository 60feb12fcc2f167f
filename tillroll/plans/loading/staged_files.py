"""Load uploaded export files: uncompressed, gzipped, or in gzipped tar archives.

Each job reads from ``staging_dir``. If it is not set, the job first writes the uploads in the
``staged_files`` table to a new staging directory in scratch space.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, lit

from tillroll.concurrency import run_concurrently
from tillroll.model import EXPORTS, MONEY_TOTAL, RECEIPT_ITEMS, RECEIPTS, TABLES, Table
from tillroll.operators.normalize import extract_table_rows
from tillroll.operators.reshaping import union_with_label
from tillroll.sources.documents import document_summary_columns, documents
from tillroll.sources.scratch import scratch_folder
from tillroll.sources.staging import read_staged_lines, stage_files
from tillroll.sources.warehouse import Warehouse, read_table

__all__ = ["full_refresh", "json_gzip_source", "json_tar_source"]

AMOUNT_COLUMNS = {RECEIPTS.name: "total_spent", RECEIPT_ITEMS.name: "final_price"}


def full_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    staging_dir: str | None = None,
) -> DataFrame:
    """Rebuild the four typed tables from the export files and return summary statistics for each.

    All lines are written to ``files_landing``, partitioned by export and outcome, which
    quarantines corrupt files and rejected lines. Each table is fully overwritten, so an
    interrupted job is safe to rerun.
    """
    target = Warehouse.for_output(spark, output_dir)
    is_known_export = col("export_name").isin([export.name for export in EXPORTS])
    lines = _load_staged_lines(spark, data_dir, staging_dir).where(is_known_export)
    landing = target.replace(
        "files_landing", lines, partition_by=["export_name", "outcome"]
    )
    export_names = {table: export.name for export in EXPORTS for table in export.tables}

    def rebuild_table(table: Table) -> tuple[str, DataFrame]:
        docs = documents(landing.where(col("export_name") == export_names[table]))
        return table.name, _summarize_table(
            table, target.replace(table.name, extract_table_rows(docs, table))
        )

    return union_with_label(
        "table_name", dict(run_concurrently(spark, rebuild_table, TABLES))
    )


def json_gzip_source(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    staging_dir: str | None = None,
) -> DataFrame:
    """Load documents from uncompressed and gzipped export files, skipping archives.

    They are written to ``loose_files_landing``, which also records corrupt files and rejected lines.
    """
    lines = _load_staged_lines(spark, data_dir, staging_dir, archives=False)
    target = Warehouse.for_output(spark, output_dir)
    landing = target.replace("loose_files_landing", lines, partition_by=["outcome"])
    return documents(landing).select(
        "file_name", "export_name", *document_summary_columns()
    )


def json_tar_source(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    staging_dir: str | None = None,
) -> DataFrame:
    """Load documents from the ``.json`` members of gzipped tar archives.

    They are written to ``archives_landing``, which also records rejected lines, corrupt archives,
    and corrupt files whose format cannot be detected.
    """
    lines = _load_staged_lines(spark, data_dir, staging_dir, archives=True)
    target = Warehouse.for_output(spark, output_dir)
    landing = target.replace("archives_landing", lines, partition_by=["outcome"])
    return documents(landing).select(
        "file_name", "member_name", *document_summary_columns()
    )


def _load_staged_lines(
    spark: SparkSession,
    data_dir: str,
    staging_dir: str | None,
    archives: bool | None = None,
) -> DataFrame:
    if staging_dir is None:
        staging_dir = scratch_folder(spark, "staging")
        stage_files(read_table(spark, data_dir, "staged_files"), staging_dir)
    return read_staged_lines(spark, staging_dir, archives=archives)


def _summarize_table(table: Table, df: DataFrame) -> DataFrame:
    non_null_count_sql = " + ".join(f"count({column})" for column in table.columns)
    amount_col = AMOUNT_COLUMNS.get(table.name)
    return df.agg(
        count("*").alias("n_rows"),
        count_distinct(table.id_column).alias("n_ids"),
        expr(f"count(*) * {len(table.columns)} - ({non_null_count_sql})").alias(
            "n_null_cells"
        ),
        (F.sum(amount_col) if amount_col else lit(None))
        .cast(MONEY_TOTAL)
        .alias("total_amount"),
    )
