"""Read and write staged export files, laid out as ``<export name>/<file name>``."""

import io
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, sequence, when
from pyspark.sql.pandas.types import from_arrow_schema

from tillroll.sizing import (
    MIB,
    estimate_size_bytes,
    get_shuffle_partitions,
    repartition_if_small,
    compute_task_count,
)
from tillroll.sources.documents import parse_lines
from tillroll.sources.filesystem import FileSystem, resolve_path_on_executor
from tillroll.sources.unpacking import READ_BUFFER_BYTES, read_blocks

CORRUPT = "damaged"

# A file is large if it exceeds the average input size per task, clamped to these bounds.
LARGE_FILE_BOUNDS = (MIB, 64 * MIB)

MAX_BATCH_BYTES = 8 * MIB
MAX_BATCH_BLOCKS = 10_000

_LINE_SCHEMA = pa.schema(
    {
        "export_name": pa.string(),
        "file_name": pa.string(),
        "member_name": pa.string(),
        "byte_offset": pa.int64(),
        "doc": pa.binary(),
        "damage": pa.string(),
    }
)

_EMPTY_NAME = "%"


def stage_files(uploads: DataFrame, staging_dir: str) -> None:
    """Write each upload's ``payload`` to ``<staging_dir>/<export_name>/<file_name>``.

    Executors write to a hidden temp file and rename it, so task retries never expose partial files.
    """
    qualified_dir = FileSystem(uploads.sparkSession, staging_dir).make_folder(
        staging_dir
    )

    def write_uploads(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = resolve_path_on_executor(qualified_dir)
        for batch in batches:
            for upload in batch.to_pylist():
                export_dir = f"{root}/{_encode_name(upload['export_name'])}"
                fs.create_dir(export_dir)
                temp_path = f"{export_dir}/.{uuid.uuid4().hex}"
                with fs.open_output_stream(temp_path, compression=None) as file:
                    file.write(upload["payload"])
                fs.move(temp_path, f"{export_dir}/{_encode_name(upload['file_name'])}")
            yield batch.select(["file_name"])

    df = repartition_if_small(uploads).select("export_name", "file_name", "payload")
    df.mapInArrow(write_uploads, "file_name string").write.format("noop").mode(
        "append"
    ).save()


def read_staged_lines(
    spark: SparkSession,
    staging_dir: str,
    *,
    archives: bool | None = None,
    large_file_bytes: int | None = None,
) -> DataFrame:
    """Read and parse every line of the plain, gzip and gzipped tar files in a staging directory.

    Each row has ``export_name``, ``file_name``, ``member_name`` (null outside archives),
    ``byte_offset`` and the columns of ``parse_lines``. A file that can't be fully decompressed
    produces a single row with the outcome ``damaged`` and the error in ``damage``. Set
    ``archives`` to True to read only archives, or to False to skip them.
    """
    root = FileSystem(spark, staging_dir).qualified(staging_dir)
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root)
    )
    total_bytes = estimate_size_bytes(files)
    n_tasks = compute_task_count(spark, total_bytes)
    min_bytes, max_bytes = LARGE_FILE_BOUNDS
    large_file_bytes = large_file_bytes or min(
        max(total_bytes // n_tasks, min_bytes), max_bytes
    )
    is_large = col("length") > large_file_bytes

    lines = _read_small_files(files.where(~is_large).coalesce(n_tasks), root, archives)
    if files.where(is_large).coalesce(n_tasks).count():
        large_file_lines = _read_large_files(
            files.where(is_large), root, archives, large_file_bytes
        )
        lines = lines.unionByName(large_file_lines)
    parsed = parse_lines(lines.withColumn("doc", col("doc").cast("string")))
    is_corrupt = col("damage").isNotNull()
    return parsed.withColumn(
        "outcome", when(is_corrupt, CORRUPT).otherwise(col("outcome"))
    )


def _read_small_files(files: DataFrame, root: str, archives: bool | None) -> DataFrame:
    """Read small files in full, so their lines are extracted and parsed without a shuffle."""
    ranges = files.selectExpr("path", "0 AS start", "length AS stop", "content")
    return _read_byte_ranges(ranges, root, archives)


def _read_large_files(
    files: DataFrame, root: str, archives: bool | None, range_bytes: int
) -> DataFrame:
    """Stream large files in byte ranges distributed across tasks.

    Gzip is not splittable, so one task decompresses each file. The lines are then repartitioned
    before parsing, which is far more expensive.
    """
    n_partitions = get_shuffle_partitions(files.sparkSession)
    start_offsets = sequence(lit(0), col("length") - 1, lit(range_bytes))
    ranges = files.select("path", explode(start_offsets).alias("start"))
    ranges = ranges.withColumn("stop", col("start") + range_bytes).repartition(
        n_partitions
    )
    lines = _read_byte_ranges(ranges, root, archives)
    return lines.repartition(n_partitions, "file_name", "member_name", "byte_offset")


def _read_byte_ranges(ranges: DataFrame, root: str, archives: bool | None) -> DataFrame:
    """Read the lines in each byte range of the files under ``root``, in size-limited batches."""

    def extract_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks, n_bytes = [], 0
        for file_range in chain.from_iterable(batch.to_pylist() for batch in batches):
            path_parts = _parse_staged_path(file_range["path"].removeprefix(f"{root}/"))
            with _open(file_range["path"], file_range.get("content")) as file:
                for block in read_blocks(
                    file, file_range["start"], file_range["stop"], archives
                ):
                    blocks.append((*path_parts, *block))
                    n_bytes += len(block.text or b"")
                    if n_bytes >= MAX_BATCH_BYTES or len(blocks) >= MAX_BATCH_BLOCKS:
                        yield _split_lines(blocks)
                        blocks, n_bytes = [], 0
        if blocks:
            yield _split_lines(blocks)

    return ranges.mapInArrow(extract_lines, from_arrow_schema(_LINE_SCHEMA))


def _split_lines(block_rows: list[tuple]) -> pa.RecordBatch:
    """Split blocks into one row per line and strip line endings, using vectorized operations."""
    blocks = pa.RecordBatch.from_struct_array(
        pa.array(block_rows, pa.struct(_LINE_SCHEMA))
    )
    lines_by_block = pc.split_pattern(
        _strip_suffix(blocks["doc"].fill_null(b""), b"\n"), b"\n"
    )
    texts = lines_by_block.flatten()
    block_indices = lines_by_block.value_parent_indices().to_numpy()
    line_lengths = pc.binary_length(texts).to_numpy() + 1
    line_offsets = np.cumsum(line_lengths) - line_lengths
    offsets_in_block = (
        line_offsets - line_offsets[lines_by_block.offsets.to_numpy()[block_indices]]
    )

    lines = blocks.drop_columns("doc").take(block_indices)
    columns = dict(zip(lines.column_names, lines.columns))
    columns["byte_offset"] = pc.add(lines["byte_offset"], offsets_in_block)
    columns["doc"] = pc.if_else(
        lines["damage"].is_null(), _strip_suffix(texts, b"\r"), None
    )
    return pa.record_batch(columns, schema=_LINE_SCHEMA)


def _strip_suffix(texts: pa.Array, suffix_byte: bytes) -> pa.Array:
    return pc.if_else(
        pc.ends_with(texts, suffix_byte), pc.binary_slice(texts, 0, -1), texts
    )


def _open(path: str, content: bytes | None) -> BinaryIO:
    if content is not None:
        return io.BytesIO(content)
    fs, resolved_path = resolve_path_on_executor(path)
    return io.BufferedReader(fs.open_input_file(resolved_path), READ_BUFFER_BYTES)


def _encode_name(name: str) -> str:
    """Percent-encode an input name as a single path segment that Spark won't treat as hidden."""
    encoded = quote(name, safe="") or _EMPTY_NAME
    return f"%{ord(encoded[0]):X}{encoded[1:]}" if encoded[0] in "._" else encoded


def _parse_staged_path(relative_path: str) -> list[str]:
    """Split a path into the export name (first directory) and the file name (the remainder)."""
    parts = (
        relative_path.split("/", 1)
        if "/" in relative_path
        else [_EMPTY_NAME, relative_path]
    )
    return ["" if part == _EMPTY_NAME else unquote(part) for part in parts]
