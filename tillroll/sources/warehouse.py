"""A directory of Parquet tables, each stored at ``<root>/<name>.parquet``."""

import logging
import time
import uuid
from collections.abc import Sequence
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tillroll.errors import SchemaMismatchError
from tillroll.model import DECLARED_SCHEMAS
from tillroll.sources.filesystem import FileSystem
from tillroll.sources.scratch import scratch_folder

log = logging.getLogger(__name__)

# Landed documents are always read in full, so variant shredding would only add overhead.
WRITE_OPTIONS = {"spark.sql.variant.inferShreddingSchema": "false"}

# Marker directory in a pending commit that lists the specific files to replace.
REPLACES_MARKER = "_replaces"


class Warehouse:
    """Reads, replaces and appends to the tables under ``root``. Assumes one writer per table.

    New data is written to a temporary directory and renamed into place once complete. A failed
    write therefore leaves the table unchanged, and a table can be rebuilt from its own rows.
    Nothing is deleted: replaced data is archived under ``<root>/_replaced``.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")

    @classmethod
    def for_output(cls, spark: SparkSession, output_dir: str | None) -> Self:
        """Return the warehouse at ``output_dir``, defaulting to a new one in scratch space."""
        return cls(spark, output_dir or scratch_folder(spark, "output"))

    @cached_property
    def files(self) -> FileSystem:
        return FileSystem(self.spark, self.root)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def has(self, name: str) -> bool:
        return self.files.exists(self.path(name))

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a table. Tables defined in the model default to their declared schema."""
        schema = schema or DECLARED_SCHEMAS.get(name)
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(self.path(name))

    def read_for_update(
        self, name: str, schema: StructType | None = None
    ) -> DataFrame | None:
        """Read a table as its writer, first completing any interrupted replacement.

        Returns None if the table doesn't exist yet.
        """
        self._finish_replacement(name)
        return self.read(name, schema) if self.has(name) else None

    def replace(
        self,
        name: str,
        df: DataFrame,
        schema: StructType | None = None,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Create or replace a table, then read it back.

        ``df`` must have exactly the columns and types of ``schema``, which defaults to the
        declared schema for tables defined in the model.
        """
        schema = schema or DECLARED_SCHEMAS.get(name) or df.schema
        _check_schema(name, df.schema, schema)
        temp_dir = self._write_aside(name, df, partition_by)
        self._finish_replacement(name)
        self.files.move(temp_dir, self._ready_path(name))
        self._finish_replacement(name)
        return self.read(name, schema).select(*schema.names)

    def replace_partitions(
        self, name: str, df: DataFrame, partition_column: str
    ) -> DataFrame:
        """Overwrite only the partitions whose ``partition_column`` values appear in ``df``.

        Returns the full table, read back from storage.
        """
        temp_dir = self._write_aside(name, df, [partition_column])
        self.files.make_folder(self.path(name))
        for partition in self.files.subfolders(temp_dir):
            self._swap_in(
                name, f"{temp_dir}/{partition}", f"{self.path(name)}/{partition}"
            )
        return self.read(name, df.schema).select(*df.columns)

    def replace_files(
        self,
        name: str,
        old_files: Sequence[str] | None,
        retained_df: DataFrame,
        added_df: DataFrame,
    ) -> DataFrame:
        """Replace ``old_files`` (or all files, if None) with ``retained_df`` and ``added_df``.

        Other files are untouched. The swap is not atomic, so readers may see a partial result. If
        it is interrupted, the table's next writer completes it. Returns the full table, read back
        from storage, with an ``is_added`` flag on each row.
        """
        temp_dir = self._write_aside(name, added_df)
        added_files = self.files.data_files(temp_dir)
        retained_df.select(*added_df.columns).write.mode("append").parquet(temp_dir)
        if old_files is not None:
            for marker in ("", *old_files):
                self.files.make_folder(f"{temp_dir}/{REPLACES_MARKER}/{marker}")
        self._finish_replacement(name)
        self.files.move(temp_dir, self._ready_path(name))
        self._finish_replacement(name)
        is_added = col("_metadata.file_name").isin(added_files)
        return self.read(name, added_df.schema).withColumn("is_added", is_added)

    def is_plain_folder(self, name: str) -> bool:
        """Return whether a table is an unpartitioned directory, as ``replace_files`` requires."""
        return self.files.is_folder(self.path(name)) and not self.files.subfolders(
            self.path(name)
        )

    def put_batch(self, name: str, batch_id: int, df: DataFrame) -> DataFrame:
        """Write a micro-batch to its own ``batch_id`` partition, so that replays are idempotent.

        Returns the batch, read back from storage.
        """
        partition_path = f"{self.path(name)}/batch_id={batch_id}"
        self._swap_in(name, self._write_aside(name, df), partition_path)
        return self.spark.read.schema(df.schema).parquet(partition_path)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append rows to an existing table, matching columns by position, and return the table."""
        schema = self.read(name).schema
        if len(df.columns) == len(schema):
            df = df.toDF(*schema.names)
        _check_schema(name, df.schema, schema)
        df.write.mode("append").parquet(self.path(name))
        return self.read(name, schema)

    def _ready_path(self, name: str) -> str:
        return f"{self.root}/_ready/{name}"

    def _unused_path(self, subdir: str, name: str) -> str:
        timestamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
        return f"{self.root}/{subdir}/{name}-{timestamp}-{uuid.uuid4().hex[:12]}"

    def _write_aside(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> str:
        temp_dir = self._unused_path("_incoming", name)
        df.write.options(**WRITE_OPTIONS).parquet(
            temp_dir, partitionBy=list(partition_by) or None
        )
        return temp_dir

    def _finish_replacement(self, name: str) -> None:
        ready_dir = self._ready_path(name)
        table_dir = self.path(name)
        if self.files.exists(f"{ready_dir}/{REPLACES_MARKER}"):
            archive_dir = self._unused_path("_replaced", name)
            old_files = set(self.files.subfolders(f"{ready_dir}/{REPLACES_MARKER}"))
            for file in old_files.intersection(self.files.data_files(table_dir)):
                self.files.move(f"{table_dir}/{file}", f"{archive_dir}/{file}")
            for file in self.files.data_files(ready_dir):
                self.files.move(f"{ready_dir}/{file}", f"{table_dir}/{file}")
            self.files.move(ready_dir, f"{archive_dir}/_done")
        elif self.files.exists(ready_dir):
            self._swap_in(name, ready_dir, table_dir)

    def _swap_in(self, name: str, source: str, target: str) -> None:
        if self.files.exists(target):
            self.files.move(target, self._unused_path("_replaced", name))
        self.files.move(source, target)
        log.info("stored %s", target)


def _check_schema(name: str, actual: StructType, expected: StructType) -> None:
    if actual.simpleString() != expected.simpleString():
        raise SchemaMismatchError(
            f"{name} is declared as {expected.simpleString()}, "
            f"but the rows are {actual.simpleString()}"
        )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple tables from the warehouse at ``data_dir``."""
    warehouse = Warehouse(spark, data_dir)
    return [warehouse.read(name) for name in names]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the warehouse at ``data_dir``."""
    return Warehouse(spark, data_dir).read(name)
