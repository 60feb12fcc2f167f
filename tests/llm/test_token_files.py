import os
import zlib
from itertools import accumulate, combinations_with_replacement

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import substring
from tokenizers import Tokenizer

from tests.llm.corpus import documents, odd_rows, generate_text
from tests.support import assert_rows_equal, read_rows
from tillroll.llm import tokenizing
from tillroll.llm.huffman import HuffmanCode
from tillroll.llm.jobs import token_file_index
from tillroll.llm.token_files import read_token_files, write_token_files
from tillroll.sources.warehouse import Warehouse


def tokenizer(name: str = "word_bpe_49k.json") -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def expected_token_bytes(texts) -> list[bytes]:
    encodings = tokenizer().encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [np.array([*encoding.ids, 2], "<u4").tobytes() for encoding in encodings]


def test_job_matches_reference_tokenizer(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    docs = sorted(read_rows(data_dir, "documents"), key=lambda row: row["doc_id"])
    token_bytes = expected_token_bytes(row["text"] for row in docs)
    offsets = accumulate((len(doc_bytes) // 4 for doc_bytes in token_bytes), initial=0)
    assert_rows_equal(
        token_file_index(spark, data_dir),
        [
            (d["doc_id"], offset, len(b) // 4, zlib.crc32(b))
            for d, offset, b in zip(docs, offsets, token_bytes)
        ],
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_piecewise_encoding_preserves_token_ids(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "MAX_CACHED_PIECES", 20)
    rng = np.random.default_rng(0)
    parts = [*"aZs'.,;:!?  \n\t\r1é́  \x1cΣİ中😀<|>", "<|endoftext|>", "'ll", "word"]
    texts = ["".join(rng.choice(parts, rng.integers(40))) for _ in range(500)]
    reference = tokenizer(name)
    encoder = tokenizing.TextEncoder(reference.to_str())
    assert encoder.is_word_level == name.startswith("word")
    for batch in (texts[:250], texts[250:], [""]):
        encoded = encoder.encode(pa.array(batch)).tolist()
        actual = [np.frombuffer(ids, "u2").tolist() for ids in encoded]
        assert actual == [
            reference.encode(text, add_special_tokens=False).ids for text in batch
        ]


@pytest.mark.parametrize("max_bits", [3, 4, 7])
def test_length_limited_huffman_code_is_optimal(max_bits):
    counts = np.array([1, 0, 1, 2, 3, 5, 8, 13, 100])
    weights = sorted(counts[counts > 0], reverse=True)
    min_total_bits = min(
        np.dot(weights, lengths)
        for lengths in combinations_with_replacement(
            range(1, max_bits + 1), len(weights)
        )
        if sum(2.0**-length for length in lengths) <= 1
    )
    code = HuffmanCode.from_counts(counts, max_bits)
    assert code.lengths.max() <= max_bits and code.lengths @ counts == min_total_bits


def test_codewords_are_canonical():
    # Example from RFC 1951, section 3.2.2.
    code = HuffmanCode(np.array([3, 3, 3, 3, 3, 2, 4, 4]))
    codewords = [
        f"{word:064b}"[:length] for word, length in zip(code.words, code.lengths)
    ]
    assert codewords == ["010", "011", "100", "101", "110", "00", "1110", "1111"]


def test_rejects_max_bits_too_small_for_vocabulary():
    with pytest.raises(ValueError, match="room for 5 ids"):
        HuffmanCode.from_counts(np.ones(5, dtype=int), 2)


def test_blocks_decode_independently():
    ids = np.random.default_rng(1).zipf(1.3, 3000) % 5000
    sizes = np.array([1000, 0, 1, 1999])
    code = HuffmanCode.from_counts(np.bincount(ids), 12)
    data, byte_offsets, checkpoints = code.encode(ids, sizes, 64)
    assert (
        code.decode(data.tobytes(), byte_offsets, checkpoints, sizes, 64) == ids
    ).all()

    data[: checkpoints[7] // 8] = 0
    block = code.decode_blocks(data.tobytes(), checkpoints[7:8], np.array([64]))
    assert (block == ids[7 * 64 : 8 * 64]).all()


def test_edge_case_rows_round_trip_across_multiple_shards(spark, odd_docs, output_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    write_token_files(
        session.read.parquet(*odd_docs.inputFiles()), output_dir, block_ids=16
    )
    rows = sorted(
        read_token_files(spark, output_dir).collect(), key=lambda row: row.start
    )

    doc_ids, texts = zip(*odd_rows())
    assert len(read_rows(output_dir, "shards")) > 1
    assert_rows_equal(
        [(row.doc_id, row.ids) for row in rows],
        zip(doc_ids, expected_token_bytes(texts)),
    )
    assert [row.doc_id for row in rows] == sorted(doc_ids, key=lambda x: (x is None, x))
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows[:-1]),
    ]


def test_empty_input_produces_readable_files(spark, no_docs, output_dir):
    write_token_files(no_docs, output_dir)
    assert read_token_files(spark, output_dir).collect() == []


def test_detects_corrupted_token_data(spark, output_dir):
    write_token_files(documents(spark, [generate_text(50, seed=1)]), output_dir)
    warehouse = Warehouse(spark, output_dir)
    # Simulate corruption by dropping the first byte.
    warehouse.replace(
        "tokens", warehouse.read("tokens").withColumn("bits", substring("bits", 2, 999))
    )
    with pytest.raises(PythonException, match="damaged"):
        read_token_files(spark, output_dir).collect()
