"""Read and write token ids compressed with a single Huffman code built from corpus-wide counts.

An output folder contains three Parquet tables:

``tokens``
    One file per shard, in order, with one row per document: ``doc_id``, ``shard``, ``offset`` (the
    token offset within the shard), ``n_tokens``, the packed ``bits``, a ``checksum`` of the ids,
    and ``checkpoints``: the bit offset of each block, so blocks can be decoded independently.
``code``
    ``token_id``, ``count`` and ``n_bits`` of every id in use. The code lengths define the code.
``shards``
    ``shard``, ``start`` (the shard's global token offset), ``n_docs``, ``n_tokens`` and
    ``block_ids``. This table is written last.
"""

import os
import zlib
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    crc32,
    input_file_block_start,
    input_file_name,
    lit,
    monotonically_increasing_id,
    struct,
)
from pyspark.sql.types import StructType

from tillroll.errors import DataError
from tillroll.llm.frames import doc_id_sort_key, share, text_or_empty
from tillroll.llm.huffman import HuffmanCode, count_blocks
from tillroll.llm.tokenizing import TextEncoder
from tillroll.llm.words import (
    make_binary_array,
    flatten_binary_array,
    make_list_array,
    sizes_to_offsets,
    iter_slices,
)
from tillroll.session import session_settings
from tillroll.sizing import MIB
from tillroll.sources.scratch import materialize
from tillroll.sources.warehouse import Warehouse

DEFAULT_VOCABULARY = "word_bpe_49k.json"

TOKENS_SCHEMA = (
    "doc_id bigint, shard int, offset bigint, n_tokens bigint, checksum bigint, "
    "checkpoints array<bigint>, bits binary"
)


def write_token_files(
    docs_df: DataFrame,
    folder: str,
    *,
    tokenizer_file: str | None = None,
    end_id: int = 2,
    order_by: Sequence[Column] | None = None,
    max_bits: int = 18,
    block_ids: int = 256,
) -> None:
    """Tokenize each text, append ``end_id``, and write the token ids in order under ``folder``.

    Documents are sorted by ``order_by``, or by default by ascending ``doc_id`` with nulls last. A
    checksum of the ids breaks ties, and duplicate rows are preserved. A null or empty text encodes
    to just ``end_id``. An empty input produces valid files with no documents. ``tokenizer_file``
    defaults to the word-level vocabulary in the ``TOKENIZER_DIR`` directory.
    """
    spark = docs_df.sparkSession
    tokenizer_path = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY
    )
    encoder = TextEncoder(Path(tokenizer_path).read_text(encoding="utf-8"))
    if not (0 <= end_id < encoder.n_ids and block_ids > 0):
        raise ValueError(
            f"end_id must be below {encoder.n_ids}, and block_ids positive"
        )

    tokenized_df = _tokenize(docs_df, encoder, end_id, order_by or [doc_id_sort_key()])
    counts = _count_ids(tokenized_df, encoder.id_type, encoder.n_ids)
    code = HuffmanCode.from_counts(counts, max_bits)

    # Include the row number so range partitioning can split identical rows across partitions.
    sort_keys = ["place", crc32("ids"), "row_no"]
    sorted_df = tokenized_df.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    encode = partial(_encode_shard, share(spark, code), encoder.id_type, block_ids)
    warehouse = Warehouse(spark, folder)
    tokens_df = warehouse.replace(
        "tokens", sorted_df.select("doc_id", "ids").mapInArrow(encode, TOKENS_SCHEMA)
    )

    used_ids = np.flatnonzero(counts)
    code_table = pa.table(
        {
            "token_id": used_ids,
            "count": counts[used_ids],
            "n_bits": code.lengths[used_ids],
        }
    )
    warehouse.replace("code", spark.createDataFrame(code_table).coalesce(1))
    warehouse.replace(
        "shards", _build_shard_index(tokens_df).withColumn("block_ids", lit(block_ids))
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the stored documents into ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's global token offset. ``ids`` holds little-endian unsigned 32-bit
    integers. A checksum mismatch raises ``DataError`` in the task.
    """
    warehouse = Warehouse(spark, folder)
    code_table = warehouse.read("code").toArrow()
    shards = warehouse.read("shards").toArrow()
    ids = code_table["token_id"].to_numpy()
    n_bits = code_table["n_bits"].to_numpy()
    code = HuffmanCode(np.bincount(ids, weights=n_bits).astype(np.int64))
    shard_starts = np.zeros(
        shards["shard"].to_numpy().max(initial=0) + 1, dtype=np.int64
    )
    shard_starts[shards["shard"].to_numpy()] = shards["start"].to_numpy()

    decode = partial(
        _decode_batches,
        share(spark, (code, shard_starts)),
        pc.max(shards["block_ids"]).as_py(),
    )
    return warehouse.read("tokens").mapInArrow(
        decode, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def stored_order() -> list[Column]:
    """Return ``order_by`` keys that preserve the on-disk row order, e.g. of a shuffled corpus."""
    return [input_file_name(), input_file_block_start(), monotonically_increasing_id()]


def _tokenize(
    docs_df: DataFrame, encoder: TextEncoder, end_id: int, order_by: Sequence[Column]
) -> DataFrame:
    """Tokenize the documents and materialize the ids, since counting and encoding both use them."""
    broadcast_encoder = share(docs_df.sparkSession, encoder)
    end_bytes = encoder.id_type.type(end_id).tobytes()

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"], 2 * MIB):
                ids = broadcast_encoder.value.encode(batch["text"][row_slice])
                terminated_ids = pc.binary_join_element_wise(ids, end_bytes, b"")
                yield batch[row_slice].drop_columns("text").append_column(
                    "ids", terminated_ids
                )

    input_df = docs_df.select(
        col("doc_id").cast("bigint"),
        struct(*(key.alias(f"key_{i}") for i, key in enumerate(order_by))).alias(
            "place"
        ),
        monotonically_increasing_id().alias("row_no"),
        text_or_empty().alias("text"),
    )
    schema = StructType(input_df.schema.fields[:-1]).add("ids", "binary")
    with session_settings(
        docs_df.sparkSession, {"spark.sql.parquet.compression.codec": "zstd"}
    ):
        return materialize(input_df.mapInArrow(tokenize_batches, schema), "token-ids")


def _count_ids(tokenized_df: DataFrame, id_type: np.dtype, n_ids: int) -> np.ndarray:
    """Count each token id across all documents. Collects at most one row per id to the driver."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_ids, dtype=np.int64)
        for batch in batches:
            for row_slice in iter_slices(batch["ids"]):
                ids = np.frombuffer(
                    flatten_binary_array(batch["ids"][row_slice])[0], dtype=id_type
                )
                counts += np.bincount(ids, minlength=n_ids)
        yield pa.record_batch({"id": np.flatnonzero(counts), "n": counts[counts > 0]})

    partial_counts_df = tokenized_df.select("ids").mapInArrow(
        count_partition, "id bigint, n bigint"
    )
    totals = partial_counts_df.groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(n_ids, dtype=np.int64)
    counts[totals["id"].to_numpy()] = totals["n"].to_numpy()
    return counts


def _build_shard_index(tokens_df: DataFrame) -> DataFrame:
    """Compute each shard's size and ``start`` offset. Collects one row per file to the driver."""
    aggregates = [count("*").alias("n_docs"), F.sum("n_tokens").alias("n_tokens")]
    shards = tokens_df.groupBy("shard").agg(*aggregates).toArrow().sort_by("shard")
    shard_starts = pa.array(sizes_to_offsets(shards["n_tokens"].to_numpy())[:-1])
    return tokens_df.sparkSession.createDataFrame(
        shards.add_column(1, "start", shard_starts)
    ).coalesce(1)


def _encode_shard(
    code: Broadcast,
    id_type: np.dtype,
    block_ids: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    shard_id = TaskContext.get().partitionId()
    base_offset = 0
    for batch in batches:
        for row_slice in iter_slices(batch["ids"], MIB // 2):
            data, byte_offsets = flatten_binary_array(batch["ids"][row_slice])
            ids = np.frombuffer(data, dtype=id_type)
            doc_offsets = byte_offsets // id_type.itemsize
            sizes = np.diff(doc_offsets)
            packed, packed_offsets, checkpoints = code.value.encode(
                ids, sizes, block_ids
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][row_slice],
                    "shard": np.full(len(sizes), shard_id, dtype=np.int32),
                    "offset": base_offset + doc_offsets[:-1],
                    "n_tokens": sizes,
                    "checksum": _checksums(ids.astype("<u4"), doc_offsets),
                    "checkpoints": make_list_array(
                        checkpoints, count_blocks(sizes, block_ids)
                    ),
                    "bits": make_binary_array(packed, packed_offsets),
                }
            )
            base_offset += len(ids)


def _decode_batches(
    shared: Broadcast, block_ids: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    code, shard_starts = shared.value
    for batch in batches:
        for row_slice in iter_slices(batch["bits"]):
            rows = batch[row_slice]
            sizes = rows["n_tokens"].to_numpy()
            checkpoints = rows["checkpoints"].flatten()
            ids = code.decode(
                *flatten_binary_array(rows["bits"]),
                checkpoints.to_numpy(),
                sizes,
                block_ids,
            )
            ids = ids.astype("<u4", copy=False)
            doc_offsets = sizes_to_offsets(sizes)
            if not np.array_equal(_checksums(ids, doc_offsets), rows["checksum"]):
                raise DataError(
                    "token files are damaged, or were written with another code"
                )
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"],
                    "start": shard_starts[rows["shard"].to_numpy()]
                    + rows["offset"].to_numpy(),
                    "n_tokens": sizes,
                    "ids": make_binary_array(ids, 4 * doc_offsets),
                }
            )


def _checksums(ids: np.ndarray, doc_offsets: np.ndarray) -> np.ndarray:
    return np.array(
        [zlib.crc32(ids[start:end]) for start, end in pairwise(doc_offsets.tolist())],
        dtype=np.int64,
    )
