"""Detect benchmark contamination in training documents using suffix arrays of the training data.

Each task splits its documents into shards, builds a suffix array per shard, and binary-searches it
for every suffix of every benchmark item, so the search does not shuffle the documents. Words are
runs of digits, letters and non-ASCII characters, compared exactly after ASCII lowercasing.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    flatten,
    greatest,
    inline,
    lit,
    negative,
    nullif,
    octet_length,
    pmod,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    xxhash64,
)

from tillroll.llm.expressions import let, named_struct, drop_contained_spans
from tillroll.llm.frames import (
    NULL_ID_SENTINEL,
    doc_id_sort_key,
    map_texts,
    share,
    unique_column_name,
    text_or_empty,
    with_struct_fields,
)
from tillroll.llm.suffix_array import Matches, SuffixArray
from tillroll.llm.words import (
    Words,
    make_list_array,
    sizes_to_offsets,
    ragged_range,
    iter_slices,
    make_struct_array,
)
from tillroll.sizing import MIB
from tillroll.sources.scratch import materialize

SHARD_BYTES = 4 * MIB

# Maximum benchmark text per broadcast, excluding one item of arbitrary length. Larger benchmarks
# are partitioned and searched one partition at a time.
BENCHMARK_BYTES = 16 * MIB

FINDINGS_TYPE = "n_words bigint, matches array<struct<start: bigint, end: bigint>>, item_ids array<string>"

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 10,
    benchmark_bytes: int = BENCHMARK_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``matches``, ``n_hit`` and ``item_ids`` to each row of ``docs``.

    ``benchmark`` has ``item_id`` and ``text`` columns. A match is a maximal verbatim run of at least
    ``window`` words from an item, or the entire item if it is shorter. Its ``start`` and exclusive
    ``end`` are zero-based word offsets. ``n_hit`` counts the words covered by matches, and
    ``item_ids`` lists the distinct matched item ids as sorted strings, with a null id mapped to the
    empty string. Null text in either input has no words, and an empty benchmark matches nothing.
    """
    df, findings, temp_cols = _with_findings(docs, benchmark, window, benchmark_bytes)
    annotated = with_struct_fields(df, findings).drop(*temp_cols)
    return annotated.withColumn("n_hit", _count_matched_words(col("matches")))


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 10,
    benchmark_bytes: int = BENCHMARK_BYTES,
) -> DataFrame:
    """Return the rows with no ``find_contamination`` match, unchanged. Null texts are kept."""
    df, findings, temp_cols = _with_findings(docs, benchmark, window, benchmark_bytes)
    return df.where(size(findings["matches"]) == 0).drop(*temp_cols)


def longest_matches(
    docs: DataFrame, benchmark: DataFrame, *, benchmark_bytes: int = BENCHMARK_BYTES
) -> DataFrame:
    """Find the longest verbatim match of each benchmark suffix across all shards.

    Returns ``item_id``, the suffix's ``item_start``, the match's ``length``, and the ``doc_id`` and
    ``doc_start`` of its first occurrence. Offsets and lengths are in words. Suffixes whose first
    word does not occur in ``docs`` are omitted.
    """
    texts = docs.select(
        doc_id_sort_key().alias("doc_id"), text_or_empty().alias("text")
    )
    schema = "item_id string, item_start bigint, length bigint, doc_id bigint, doc_start bigint"
    best = F.min(struct(negative("length"), "doc_id", "doc_start", "length"))

    def search(items: DataFrame) -> DataFrame:
        per_task = texts.mapInArrow(
            partial(_longest_matches_in_partition, _broadcast_benchmark(items)), schema
        )
        return materialize(
            per_task.groupBy("item_id", "item_start").agg(best.alias("best")), "best"
        )

    return (
        reduce(
            DataFrame.unionByName,
            map(search, _partition_benchmark(benchmark, benchmark_bytes)),
        )
        .select("item_id", "item_start", "best.length", "best.doc_id", "best.doc_start")
        .withColumn("doc_id", nullif("doc_id", lit(NULL_ID_SENTINEL)))
    )


def _partition_benchmark(benchmark: DataFrame, max_bytes: int) -> list[DataFrame]:
    """Deduplicate the items and hash-partition them into parts of at most ``max_bytes``.

    The limit excludes each part's largest item. Hash partitioning can be skewed, so the parts are
    measured and their number is increased until all of them fit.
    """
    item_id = coalesce(col("item_id").cast("string"), lit(""))
    items = benchmark.select(
        item_id.alias("item_id"), text_or_empty().alias("text")
    ).distinct()
    item_bytes = octet_length("text") + octet_length("item_id")
    n_parts = 1
    while True:
        part_id = pmod(xxhash64("item_id", "text"), lit(n_parts))
        sizes = items.groupBy(part_id).agg(
            (F.sum(item_bytes) - F.max(item_bytes)).alias("n_bytes")
        )
        largest = sizes.agg(F.max("n_bytes")).first()[0] or 0
        if largest <= max_bytes:
            return [items.where(part_id == n) for n in range(n_parts)]
        n_parts = math.ceil(n_parts * largest / max_bytes)


def _broadcast_benchmark(items: DataFrame) -> Broadcast:
    return share(items.sparkSession, _BenchmarkIndex(items.toArrow()))


def _with_findings(
    docs: DataFrame, benchmark: DataFrame, window: int, benchmark_bytes: int
) -> tuple[DataFrame, Column, list[str]]:
    """Return the documents, their findings expression, and the temporary columns to drop later."""
    if window < 1:
        raise ValueError(f"window must be positive, not {window}")

    def search(items: DataFrame) -> Column:
        return map_texts(
            partial(_search_shard, _broadcast_benchmark(items), window),
            FINDINGS_TYPE,
            SHARD_BYTES,
        )

    first_part, *other_parts = _partition_benchmark(benchmark, benchmark_bytes)
    if not other_parts:
        return docs, search(first_part), []

    join_key = unique_column_name(docs, "digest")
    hits_col = unique_column_name(docs, "more")
    digest = unhex(sha2(text_or_empty(), 256))

    def find_hits(items: DataFrame) -> DataFrame:
        findings = docs.select(digest.alias(join_key), inline(array(search(items))))
        return materialize(findings.where("size(matches) > 0"), "benchmark-hits")

    aggs = (flatten(collect_set(name)).alias(name) for name in ("matches", "item_ids"))
    hits = reduce(DataFrame.unionByName, map(find_hits, other_parts))
    hits = materialize(
        hits.groupBy(join_key).agg(struct(*aggs).alias(hits_col)), "benchmark-hits"
    )
    joined = docs.withColumn(join_key, digest).join(hits, join_key, "left")
    return (
        joined,
        let(search(first_part), partial(_merge_findings, col(hits_col))),
        [join_key, hits_col],
    )


def _merge_findings(more: Column, found: Column) -> Column:
    def concat_field(name: str) -> Column:
        return concat(found[name], coalesce(more[name], array()))

    def keep_maximal(matches: Column) -> Column:
        def negate_end(match: Column) -> Column:
            return match.withField("end", -match["end"])

        sorted_matches = sort_array(transform(matches, negate_end))
        return drop_contained_spans(transform(sorted_matches, negate_end))

    return named_struct(
        n_words=found["n_words"],
        matches=keep_maximal(concat_field("matches")),
        item_ids=sort_array(array_distinct(concat_field("item_ids"))),
    )


def _count_matched_words(matches: Column) -> Column:
    """Count the words covered by any match. Starts and ends must both be in ascending order."""

    def add_match(acc: Column, match: Column) -> Column:
        new_words = match["end"] - greatest(match["start"], acc["end"])
        return named_struct(n=acc["n"] + new_words, end=match["end"])

    zero = lit(0).cast("bigint")
    return aggregate(matches, named_struct(n=zero, end=zero), add_match)["n"]


class _EncodedTexts:
    """Texts encoded as one flat ``words`` array of 1-based word ids, each text terminated by 0.

    Out-of-vocabulary words are also encoded as 0, since they cannot be part of a match.
    """

    def __init__(self, texts: pa.Array, vocabulary: pa.Array | None = None) -> None:
        tokenized = Words(pc.ascii_lower(texts), _SEPARATORS)
        values = tokenized.values()
        self.vocabulary = values.unique() if vocabulary is None else vocabulary
        word_ids = pc.index_in(values, self.vocabulary).fill_null(-1).to_numpy() + 1
        self.words = np.insert(word_ids, tokenized.first_word[1:], 0)
        self.counts = tokenized.counts
        self.offsets = sizes_to_offsets(tokenized.counts + 1)

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map positions in ``words`` to text indices and word offsets within those texts."""
        text_indices = np.searchsorted(self.offsets, positions, side="right") - 1
        return text_indices, positions - self.offsets[text_indices]


class _BenchmarkIndex(_EncodedTexts):
    def __init__(self, items: pa.Table) -> None:
        super().__init__(items["text"].combine_chunks())
        self.item_ids = items["item_id"].unique().sort()
        self.id_numbers = pc.index_in(items["item_id"], self.item_ids).to_numpy()


def _search_shard(shared: Broadcast, window: int, texts: pa.Array) -> pa.Array:
    benchmark: _BenchmarkIndex = shared.value
    shard = _EncodedTexts(texts, benchmark.vocabulary)
    suffixes = SuffixArray(shard.words)
    match_lengths = np.zeros(len(shard.words), dtype=np.int32)
    pairs = [np.empty(0, dtype=np.int64)]
    for found in suffixes.search(benchmark.words):
        item_indices, _ = benchmark.locate(found.queries)
        min_lengths = np.minimum(benchmark.counts[item_indices], window)
        *_, positions = suffixes.occurrences(found.where(min_lengths <= found.length))
        match_lengths[positions] = found.length
        if (is_window := min_lengths == found.length).any():
            id_numbers = benchmark.id_numbers[item_indices[is_window]]
            pairs.append(
                _find_text_item_pairs(
                    shard, suffixes, found.where(is_window), id_numbers
                )
            )

    starts = np.flatnonzero(match_lengths)
    max_ends = np.maximum.accumulate(starts + match_lengths[starts])
    starts = starts[np.diff(max_ends, prepend=0) > 0]
    text_indices, word_offsets = shard.locate(starts)
    pairs = np.unique(np.concatenate(pairs))
    return make_struct_array(
        n_words=shard.counts,
        matches=make_list_array(
            make_struct_array(
                start=word_offsets, end=word_offsets + match_lengths[starts]
            ),
            np.bincount(text_indices, minlength=len(texts)),
        ),
        item_ids=make_list_array(
            benchmark.item_ids.take(pairs & 0xFFFFFFFF),
            np.bincount(pairs >> 32, minlength=len(texts)),
        ),
    )


def _find_text_item_pairs(
    shard: _EncodedTexts,
    suffixes: SuffixArray,
    windows: Matches,
    id_numbers: np.ndarray,
) -> np.ndarray:
    """Return the distinct (text, item) pairs where the text contains one of the item's windows.

    Each pair is packed into a single integer as ``text_index << 32 | id_number``.
    """
    ngrams, sizes, positions = suffixes.occurrences(windows)
    postings = np.unique(
        np.repeat(np.arange(len(sizes)), sizes) << 32 | shard.locate(positions)[0]
    )
    doc_freqs = np.bincount(postings >> 32)
    text_indices = (
        postings[ragged_range(sizes_to_offsets(doc_freqs)[ngrams], doc_freqs[ngrams])]
        & 0xFFFFFFFF
    )
    return np.unique(text_indices << 32 | np.repeat(id_numbers, doc_freqs[ngrams]))


def _longest_matches_in_partition(
    shared: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    benchmark: _BenchmarkIndex = shared.value
    length, doc_id, doc_start = np.zeros((3, len(benchmark.words)), dtype=np.int64)
    for batch in batches:
        for chunk in iter_slices(batch["text"], SHARD_BYTES):
            shard = _EncodedTexts(batch["text"][chunk], benchmark.vocabulary)
            suffixes = SuffixArray(shard.words)
            shard_doc_ids = batch["doc_id"][chunk].to_numpy()
            for found in suffixes.search(benchmark.words):
                found = found.where(length[found.queries] <= found.length)
                ids, offsets = _find_first_occurrences(
                    shard, shard_doc_ids, suffixes, found
                )
                idx = found.queries
                is_earlier = (ids < doc_id[idx]) | (ids == doc_id[idx]) & (
                    offsets < doc_start[idx]
                )
                is_better = (length[idx] < found.length) | is_earlier
                idx = idx[is_better]
                length[idx], doc_id[idx], doc_start[idx] = (
                    found.length,
                    ids[is_better],
                    offsets[is_better],
                )

    matched = np.flatnonzero(length)
    item_indices, item_starts = benchmark.locate(matched)
    yield pa.record_batch(
        {
            "item_id": benchmark.item_ids.take(benchmark.id_numbers[item_indices]),
            "item_start": item_starts,
            "length": length[matched],
            "doc_id": doc_id[matched],
            "doc_start": doc_start[matched],
        }
    )


def _find_first_occurrences(
    shard: _EncodedTexts,
    shard_doc_ids: np.ndarray,
    suffixes: SuffixArray,
    found: Matches,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's smallest matching document id and first word offset in that document."""
    ngrams, sizes, positions = suffixes.occurrences(found)
    text_indices, word_offsets = shard.locate(positions)
    doc_ids = shard_doc_ids[text_indices]
    group_starts = sizes_to_offsets(sizes)[:-1]
    min_doc_ids = np.minimum.reduceat(doc_ids, group_starts)
    word_offsets[doc_ids != np.repeat(min_doc_ids, sizes)] = len(shard.words)
    return min_doc_ids[ngrams], np.minimum.reduceat(word_offsets, group_starts)[ngrams]
