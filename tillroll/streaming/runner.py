"""Runs a micro-batch stream over an export's raw lines until all available input is processed."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillroll.errors import DataError
from tillroll.model import RAW_LINES_SCHEMA, USERS, Export
from tillroll.operators.joins import salted_join
from tillroll.session import session_settings
from tillroll.sizing import MAX_TASK_BYTES, estimate_size_bytes, compute_task_count
from tillroll.sources.warehouse import Warehouse

MIN_BATCHES = 3

# When processing a backlog, limit each batch to this many tasks' worth of input per core.
MAX_TASKS_PER_CORE = 4

# State grows with the number of ids, so keep it on disk and use changelog checkpointing.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class ExportStream:
    """Streams an export's raw lines from ``data_dir`` into tables in ``output_dir``."""

    def __init__(
        self,
        spark: SparkSession,
        export: Export,
        data_dir: str,
        output_dir: str | None,
        min_batches: int = MIN_BATCHES,
    ) -> None:
        self.source = Warehouse(spark, data_dir)
        self.target = Warehouse.for_output(spark, output_dir)
        self._spark = spark
        self._lines_table = export.lines_table
        self._min_batches = min_batches
        self._can_resume = output_dir is not None

    def catch_up(
        self,
        table: str,
        transform: Callable[[DataFrame], DataFrame],
        write_batch: Callable[[DataFrame, int], None],
        output_mode: str = "append",
    ) -> None:
        """Pass each new batch of ``transform(lines)`` and its batch id to ``write_batch``.

        ``write_batch`` keeps ``table`` up to date. It must be idempotent, because Spark replays
        an unfinished batch with the same id after a restart.
        """
        checkpoint = f"{self.target.root}/_checkpoints/{table}"
        if self.target.has(table) and not self.target.files.exists(checkpoint):
            raise DataError(
                f"{checkpoint} is gone, so lines would be added to {table} twice"
            )
        transformed = transform(self._open(f"{table}_inbox"))
        with session_settings(self._spark, STATE_SETTINGS):
            query = (
                transformed.writeStream.outputMode(output_mode)
                .option("checkpointLocation", checkpoint)
                .trigger(availableNow=True)
                .foreachBatch(write_batch)
                .start()
            )
        try:
            query.awaitTermination()
        finally:
            query.stop()
        if not self.target.has(table):
            # No input yet, so write an empty batch. The first real batch overwrites it.
            write_batch(self._spark.createDataFrame([], transformed.schema), 0)

    def known_users(self, batch: DataFrame) -> DataFrame:
        """Return the ``user_id`` of each ``users`` row referenced by a materialized batch.

        As long as the batch passes the broadcast size check, ``users`` is scanned without a shuffle.
        """
        user_ids = self.source.read(USERS.name).select("user_id")
        return salted_join(user_ids, batch.select("user_id"), "user_id", "left_semi")

    def _open(self, staging_table: str) -> DataFrame:
        """Open the lines as a stream. Spark reads whole files from a directory, so a single file is split."""
        spark = self._spark
        path = self.source.path(self._lines_table)
        lines = self.source.read(self._lines_table)
        is_single_file = not self.source.files.is_folder(path)
        has_too_few_files = (
            not self._can_resume and len(lines.inputFiles()) < self._min_batches
        )
        if is_single_file or has_too_few_files or self.target.has(staging_table):
            path = self.target.path(staging_table)
            lines = self._deliver(lines, staging_table)

        reader = spark.readStream.schema(RAW_LINES_SCHEMA)
        max_batch_bytes = (
            MAX_TASKS_PER_CORE * spark.sparkContext.defaultParallelism * MAX_TASK_BYTES
        )
        if estimate_size_bytes(lines) // self._min_batches > max_batch_bytes:
            return reader.option("maxBytesPerTrigger", max_batch_bytes).parquet(path)
        files_per_batch = max(1, len(lines.inputFiles()) // self._min_batches)
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)

    def _deliver(self, lines: DataFrame, staging_table: str) -> DataFrame:
        """Append lines missing from ``staging_table`` as new files, in arrival order."""
        n_tasks = compute_task_count(
            self._spark, estimate_size_bytes(lines) // self._min_batches
        )
        n_files = n_tasks * self._min_batches
        staged_lines = self.target.read_for_update(staging_table, RAW_LINES_SCHEMA)
        if staged_lines is None:
            return self.target.replace(
                staging_table, lines.repartitionByRange(n_files, "line_id")
            )
        new_lines = lines.join(staged_lines, "line_id", "left_anti")
        if new_lines.isEmpty():
            return staged_lines
        return self.target.append(
            staging_table, new_lines.repartitionByRange(n_files, "line_id")
        )
