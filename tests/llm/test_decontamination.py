import random
import re
from unittest import mock

import numpy as np
import pytest

from tests.llm.corpus import assert_preserves_input, documents, generate_text
from tests.support import assert_matches_sql, assert_rows_equal
from tillroll.llm import decontamination
from tillroll.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    longest_matches,
)
from tillroll.llm.jobs import benchmark_contamination
from tillroll.llm.suffix_array import SuffixArray

BENCHMARK_SCHEMA = "item_id bigint, text string"


def split_words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def random_text(rng: random.Random, n_words: int) -> str:
    return "".join(rng.choice("aAbcéÉ") + rng.choice(" _-\n.") for _ in range(n_words))


def brute_force_contamination(text: str, items: list[tuple], window: int) -> tuple:
    words = split_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = split_words(item)
        size = min(window, len(item))
        ngrams = [item[i : i + size] for i in range(len(item) - size + 1) if size]
        for start in range(len(words)):
            if words[start : start + size] in ngrams:
                matched_positions.update(range(start, start + size))
                matched_ids.add("" if item_id is None else str(item_id))
    return len(words), len(matched_positions), sorted(matched_ids)


def test_job_matches_reference_sql(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    result = benchmark_contamination(spark, data_dir)
    assert_matches_sql(result, "benchmark_contamination", data_dir)
    assert result.where("contaminated").count() > 0


@pytest.mark.parametrize("seed", range(5))
def test_suffixes_are_sorted(seed):
    words = np.random.default_rng(seed).choice(3, 300, p=[0.02, 0.9, 0.08])
    words[-1] = 0
    word_ids = words.tolist()
    suffixes = [
        word_ids[start : word_ids.index(0, start)] for start in SuffixArray(words).order
    ]
    assert suffixes == sorted(
        word_ids[start : word_ids.index(0, start)] for start in np.flatnonzero(words)
    )


@pytest.mark.parametrize("benchmark_bytes", [10**6, 150])
def test_find_contamination_matches_brute_force(spark, benchmark_bytes):
    rng = random.Random(3)
    texts = [random_text(rng, rng.randrange(60)) for _ in range(80)] + ["a " * 500]
    items = [(n * 3, random_text(rng, rng.randrange(3, 20))) for n in range(10)]
    items += [items[0], (3, "a a a a a a a"), (None, "b c b é"), (77, None), (78, "?!")]
    result = find_contamination(
        documents(spark, texts),
        spark.createDataFrame(items, BENCHMARK_SCHEMA).coalesce(1),
        window=5,
        benchmark_bytes=benchmark_bytes,
    )
    rows = sorted(result.collect(), key=lambda row: row.doc_id)
    expected = [brute_force_contamination(text, items, 5) for text in texts]
    assert [(row.n_words, row.n_hit, row.item_ids) for row in rows] == expected


def test_chunked_benchmark_matches_unchunked_and_bounds_chunk_size(spark):
    rng = random.Random(4)
    docs = documents(
        spark, [random_text(rng, n_words) for n_words in (0, 30, 300, 30_000)]
    )
    items = [(n, random_text(rng, rng.randrange(2, 12))) for n in range(16)] + [
        (99, random_text(rng, 400))
    ]
    benchmark = spark.createDataFrame(items, BENCHMARK_SCHEMA).coalesce(1)
    with mock.patch.object(
        decontamination, "share", wraps=decontamination.share
    ) as share_spy:
        chunked = find_contamination(docs, benchmark, window=3, benchmark_bytes=160)
    unchunked = find_contamination(docs, benchmark, window=3)
    assert sorted(chunked.collect()) == sorted(unchunked.collect())

    bytes_by_item = {
        str(item_id): len(f"{item_id}{text}".encode()) for item_id, text in items
    }
    chunks = [call.args[1].item_ids.to_pylist() for call in share_spy.call_args_list]
    assert sorted(sum(chunks, [])) == sorted(bytes_by_item)
    assert all(
        sum(sorted(map(bytes_by_item.get, chunk))[:-1]) <= 160 for chunk in chunks
    )


def test_returns_longest_match_and_first_occurrence_per_suffix(spark):
    docs = documents(spark, ["x b c", "c d. b c d", "A b c", "b c d"])
    benchmark = spark.createDataFrame([(7, "a b c d e")], BENCHMARK_SCHEMA).coalesce(1)
    assert_rows_equal(
        longest_matches(docs, benchmark),
        [("7", 0, 3, 2, 0), ("7", 1, 3, 1, 2), ("7", 2, 2, 1, 0), ("7", 3, 1, 1, 1)],
    )


def test_drops_edge_case_rows_only_if_contaminated(spark, odd_docs):
    last_words = " ".join(generate_text(70_000, seed=5).split()[-10:])
    items = [(1, last_words), (2, generate_text(80, seed=1))]
    benchmark = spark.createDataFrame(items, BENCHMARK_SCHEMA).coalesce(1)
    assert_preserves_input(find_contamination(odd_docs, benchmark), odd_docs)
    clean_rows = [
        row
        for row in odd_docs.collect()
        if not brute_force_contamination(row.text, items, 10)[1]
    ]
    assert len(clean_rows) == odd_docs.count() - 5
    assert_rows_equal(drop_contaminated(odd_docs, benchmark), clean_rows)


def test_empty_inputs_produce_no_matches(spark, odd_docs, no_docs):
    benchmark = odd_docs.selectExpr("doc_id AS item_id", "text")
    assert find_contamination(no_docs, benchmark).collect() == []
    assert_rows_equal(drop_contaminated(odd_docs, benchmark.limit(0)), odd_docs)
