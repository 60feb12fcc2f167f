"""Overwrite and append to warehouse tables."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.model import RECEIPTS, USER_EXPORT, USERS
from tillroll.operators.normalize import extract_table_rows
from tillroll.sources.documents import read_documents
from tillroll.sources.warehouse import Warehouse

__all__ = ["table_replace", "table_append"]


def table_replace(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    name: str = "snapshot"
) -> DataFrame:
    """Write users to table ``name``, then overwrite its data and schema with receipts.

    Each write is validated against the declared schema. The result is read with the schema
    inferred from the files, so the job also verifies that overwrites work on a new file system.
    """
    source = Warehouse(spark, data_dir)
    target = Warehouse.for_output(spark, output_dir)
    for table in (USERS, RECEIPTS):
        target.replace(name, source.read(table.name), table.schema)
    return target.read(name)


def table_append(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Copy users to ``users_extended`` and append the typed user export without deduplicating."""
    source = Warehouse(spark, data_dir)
    target = Warehouse.for_output(spark, output_dir)
    target.replace("users_extended", source.read(USERS.name), USERS.schema)
    return target.append(
        "users_extended", extract_table_rows(read_documents(source, USER_EXPORT), USERS)
    )
