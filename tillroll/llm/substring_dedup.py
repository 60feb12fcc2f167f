"""Remove long passages duplicated from earlier documents, using suffix automata.

Passages from earlier documents are partitioned into bounded-size reference shards, each indexed by
a suffix automaton (the build side). Later text probes the automata, whose matching statistics give
the maximal repeated spans. Probing every shard with every document would be quadratic in corpus
size, so ``excerpts`` first finds the candidate parts of each text and the shard each must probe.

The most heavily probed automata are broadcast, up to a size limit, so their probe text is matched
without a shuffle. Every other shard is sent only to the tasks that receive its probe text.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import accumulate, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    arrow_udf,
    ceil,
    col,
    collect_set,
    count_if,
    desc,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from tillroll.llm.excerpts import TEXT_KEY, find_shared_excerpts
from tillroll.llm.expressions import named_struct
from tillroll.llm.frames import (
    doc_id_sort_key,
    unique_column_name,
    text_or_empty,
    with_struct_fields,
)
from tillroll.llm.suffix_automaton import SuffixAutomaton
from tillroll.llm.words import SLICE_ROWS, Words, iter_slices
from tillroll.operators.joins import salted_join
from tillroll.session import session_settings
from tillroll.sizing import get_shuffle_partitions
from tillroll.sources.scratch import (
    EAGER_SHUFFLE_CLEANUP,
    materialize,
    materialize_with_count,
)

# An automaton takes about 400 bytes per word in memory, and about 50 when serialized.
SHARD_WORDS = 20_000
BROADCAST_WORDS = 500_000

# Probe words per task, as a multiple of the shard size. Non-broadcast shards with more probe text
# are replicated across additional tasks.
DEMAND_PER_TASK = 25

_SPANS_SCHEMA = "doc_id bigint, text_hash bigint, start bigint, end bigint"
_SPAN_ARROW_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_RESULT_ARROW_TYPE = pa.struct(
    {
        "kept_text": pa.string(),
        "removed": pa.list_(_SPAN_ARROW_TYPE),
        "n_removed": pa.int64(),
    }
)
_RESULT_TYPE = "kept_text string, removed array<struct<start: bigint, end: bigint>>, n_removed bigint"


def remove_repeated_passages(
    docs: DataFrame,
    *,
    min_words: int = 50,
    shard_words: int = SHARD_WORDS,
    broadcast_words: int = BROADCAST_WORDS,
) -> DataFrame:
    """Deduplicate passages, adding ``kept_text``, ``removed`` (spans) and ``n_removed`` (words).

    Words are split on ASCII whitespace and compared exactly. A word is removed if it is part of a
    run of ``min_words`` words that also occurs in a document with a smaller ``doc_id``, even if the
    run is removed there too. Spans have a ``start`` and an exclusive ``end``, as zero-based word
    offsets. The remaining text keeps its whitespace, and null text stays null. Duplicates within a
    document, or across rows with the same id, are kept; rows with a null id count as one document
    that sorts last. ``shard_words`` and ``broadcast_words`` bound memory usage and don't affect
    the result.
    """
    if min_words < 1 or shard_words < 1:
        raise ValueError("min_words and shard_words must be positive")
    key_columns = [doc_id_sort_key(), xxhash64("text")]
    texts = docs.select(*key_columns, text_or_empty()).toDF(*TEXT_KEY, "text")
    with session_settings(docs.sparkSession, EAGER_SHUFFLE_CLEANUP):
        spans = _find_repeated_spans(texts, min_words, shard_words, broadcast_words)
        # A hash join avoids sorting the texts. Spans grow with the corpus, so don't broadcast them.
        spans = materialize(spans, "repeated-spans").hint("shuffle_hash")

    *join_keys, spans_column = temp_columns = [
        unique_column_name(docs, name) for name in spans.columns
    ]
    joined = docs.withColumns(dict(zip(join_keys, key_columns))).join(
        spans.toDF(*temp_columns), join_keys, "left"
    )
    # Only texts with spans to remove are sent to the Python UDF.
    has_spans = col(spans_column).isNotNull()
    removal_result = arrow_udf(_remove_spans_from_batches, _RESULT_TYPE)(
        when(has_spans, text_or_empty()).otherwise(""), spans_column
    )
    kept_text = when(has_spans, col("kept_text")).otherwise(col("text"))
    return (
        with_struct_fields(joined, removal_result)
        .withColumn("kept_text", kept_text)
        .drop(*temp_columns)
    )


def _find_repeated_spans(
    texts: DataFrame, min_words: int, shard_words: int, broadcast_words: int
) -> DataFrame:
    """Return the ``spans`` to remove for each ``TEXT_KEY``. Spans may overlap."""
    excerpts = find_shared_excerpts(
        texts, min_words, anchor_words=max(1, min_words // 3)
    )
    excerpts = materialize(
        excerpts.withColumn("digest", unhex(sha2("text", 256))), "excerpts"
    )

    # Match only the first occurrence of each excerpt, since later ones are exact duplicates.
    passages = excerpts.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"),
        *(any_value(name).alias(name) for name in ("home", "owner", "n_words", "text")),
    )
    passages = materialize(
        passages.withColumn("text_hash", xxhash64("text")), "passages"
    )
    fragments = _assign_build_probe_roles(passages, min_words, shard_words)
    matched = _aggregate_spans(
        _match_passages(fragments, min_words, shard_words, broadcast_words)
    )

    first_occurrences = passages.join(matched, TEXT_KEY, "left")
    first_occurrences = first_occurrences.select(
        "digest", col("doc_id").alias("first_doc"), "spans"
    )
    full_span = array(named_struct(start=lit(0), end=col("n_words")))
    excerpt_spans = when(col("doc_id") > col("first_doc"), full_span).otherwise(
        col("spans")
    )
    occurrences = excerpts.select(*TEXT_KEY, "digest", "offset", "n_words")
    return _aggregate_spans(
        salted_join(occurrences, first_occurrences, "digest")
        .select(*TEXT_KEY, "offset", inline(excerpt_spans))
        .withColumns({bound: col(bound) + col("offset") for bound in ("start", "end")})
    )


def _aggregate_spans(spans: DataFrame) -> DataFrame:
    sorted_spans = sort_array(collect_set(struct("start", "end")))
    return spans.groupBy(*TEXT_KEY).agg(sorted_spans.alias("spans"))


def _assign_build_probe_roles(
    passages: DataFrame, min_words: int, shard_words: int
) -> DataFrame:
    """Return passage fragments keyed by ``home``, flagged as build side, probe side or both.

    A ``home`` key with more words than fit in a shard is skewed by a phrase common to many
    contexts. Its passages are split again with full windows as anchors, so that only first
    occurrences are indexed.
    """
    key_stats = passages.groupBy("home").agg(
        (F.sum("n_words") > shard_words).alias("is_crowded"),
        F.max("doc_id").alias("latest"),
    )
    passages = salted_join(passages.drop("digest"), key_stats, "home").where(
        "owner < latest"
    )
    passages, n_skewed = materialize_with_count(
        passages, "rival-passages", count_if("is_crowded")
    )

    common_exprs = [
        "home",
        *TEXT_KEY,
        "offset",
        "n_words",
        "text",
        "doc_id > owner AS is_streamed",
    ]
    fragments = passages.where("NOT is_crowded").withColumn("offset", lit(0))
    fragments = fragments.selectExpr(*common_exprs, "doc_id < latest AS is_stored")
    if not n_skewed:
        return fragments
    skewed_fragments = find_shared_excerpts(
        passages.where("is_crowded"), min_words, anchor_words=min_words
    )
    return fragments.unionByName(
        skewed_fragments.selectExpr(*common_exprs, "is_home AS is_stored")
    )


def _match_passages(
    fragments: DataFrame, min_words: int, shard_words: int, broadcast_words: int
) -> DataFrame:
    """Shard fragments by ``home``, probe each shard's automaton, and return the matched spans."""
    build_words = F.sum(col("n_words") * col("is_stored").cast("int"))
    probe_words = F.sum(col("n_words") * col("is_streamed").cast("int"))
    fragments, n_build_words = materialize_with_count(fragments, "pieces", build_words)
    n_shards = math.ceil((n_build_words or 1) / shard_words)
    fragments = fragments.withColumn("shard", pmod("home", lit(n_shards)))
    shard_stats = fragments.groupBy("shard").agg(
        build_words.alias("size"), probe_words.alias("demand")
    )
    shard_stats = materialize(shard_stats, "shard-sizes")

    hot_shards = shard_stats.orderBy(desc("demand"), "shard").take(
        2 * broadcast_words // shard_words + 1
    )
    cumulative_sizes = accumulate(shard["size"] for shard in hot_shards)
    broadcast_shard_ids = [
        shard["shard"]
        for shard, total in zip(hot_shards, cumulative_sizes)
        if total <= broadcast_words
    ]
    is_broadcast = col("shard").isin(broadcast_shard_ids)
    automata = _broadcast_automata(fragments.where(is_broadcast & col("is_stored")))

    local_probes = fragments.where(is_broadcast & col("is_streamed")).withColumn(
        "lane", lit(0)
    )
    shuffled = _replicate_shards(
        fragments.where(~is_broadcast), shard_stats, DEMAND_PER_TASK * shard_words
    )
    sort_keys = ["shard", "lane", "is_streamed", "doc_id"]
    columns = [*sort_keys, "text_hash", "offset", "text"]
    return (
        local_probes.select(*columns)
        .unionByName(shuffled.select(*columns))
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(partial(_match_partition, automata, min_words), _SPANS_SCHEMA)
    )


def _broadcast_automata(build_side: DataFrame) -> Broadcast:
    """Build each shard's automaton in a task and broadcast them serialized, keyed by shard."""

    def build_automaton(shard: pa.Table) -> pa.Table:
        automaton = SuffixAutomaton()
        for row in shard.sort_by("doc_id").to_pylist():
            automaton.add(row["doc_id"], row["text"].split())
        return pa.table(
            {"shard": shard["shard"][:1], "automaton": [automaton.to_bytes()]}
        )

    by_shard = build_side.select("shard", "doc_id", "text").groupBy("shard")
    serialized_automata = by_shard.applyInArrow(
        build_automaton, "shard bigint, automaton binary"
    ).collect()
    return build_side.sparkSession.sparkContext.broadcast(dict(serialized_automata))


def _replicate_shards(
    fragments: DataFrame, shard_stats: DataFrame, words_per_salt: int
) -> DataFrame:
    """Salt each shard's probe side and replicate its build side for every salt (``lane``)."""
    n_salts = ceil(col("demand") / words_per_salt).cast("int")
    skewed_shards = shard_stats.select("shard", n_salts.alias("n_lanes")).where(
        "n_lanes > 1"
    )
    fragments = salted_join(fragments, skewed_shards, "shard", "left").fillna(
        {"n_lanes": 1}
    )
    all_salts = explode(sequence(lit(0), col("n_lanes") - 1))
    build_side = fragments.where("is_stored").withColumn("lane", all_salts)
    salt = pmod(F.hash(*TEXT_KEY, "offset"), col("n_lanes"))
    probe_side = fragments.where("is_streamed").withColumn("lane", salt)
    combined = build_side.withColumn("is_streamed", lit(False)).unionByName(probe_side)
    return combined.repartition(
        get_shuffle_partitions(fragments.sparkSession), "shard", "lane"
    )


def _match_partition(
    automata: Broadcast, min_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for b in batches
        for row_slice in iter_slices(b["text"])
        for row in b[row_slice].to_pylist()
    )
    spans = _probe_automata(automata, min_words, rows)
    while chunk := list(islice(spans, SLICE_ROWS)):
        yield pa.record_batch(dict(zip([*TEXT_KEY, "start", "end"], zip(*chunk))))


def _probe_automata(
    automata: Broadcast, min_words: int, rows: Iterable[dict]
) -> Iterator[tuple]:
    """Yield the repeated spans of probe rows, loading one automaton at a time.

    Each (``shard``, ``lane``) group uses a broadcast automaton or builds one from its build-side
    rows, which must come first.
    """
    for (shard, _), group_rows in groupby(rows, itemgetter("shard", "lane")):
        serialized = automata.value.get(shard)
        automaton = (
            SuffixAutomaton.from_bytes(serialized) if serialized else SuffixAutomaton()
        )
        for row in group_rows:
            doc_id = row["doc_id"]
            offset = row["offset"]
            words = row["text"].split()
            if not row["is_streamed"]:
                automaton.add(doc_id, words)
                continue
            for start, end in automaton.repeated_spans(doc_id, words, min_words):
                yield doc_id, row["text_hash"], offset + start, offset + end


def _remove_spans_from_batches(
    batches: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    for texts, spans in batches:
        for row_slice in iter_slices(texts):
            words = Words(texts[row_slice])
            results = [
                _remove_spans_from_text(words, i, text_spans or ())
                for i, text_spans in enumerate(spans[row_slice].to_pylist())
            ]
            yield pa.array(results, _RESULT_ARROW_TYPE)


def _remove_spans_from_text(
    words: Words, text_index: int, spans: Iterable[dict]
) -> tuple[bytes, list[dict], int]:
    """Merge sorted spans and remove their words, including trailing whitespace."""
    merged: list[dict] = []
    for span in spans:
        if merged and span["start"] <= merged[-1]["end"]:
            merged[-1]["end"] = max(merged[-1]["end"], span["end"])
        else:
            merged.append(span)

    starts = words.starts[
        words.first_word[text_index] : words.first_word[text_index + 1]
    ]
    kept_chunks = []
    cursor = words.offsets[text_index]
    text_end = words.offsets[text_index + 1] - 1
    for span in merged:
        kept_chunks.append(words.data[cursor : starts[span["start"]]])
        cursor = starts[span["end"]] if span["end"] < len(starts) else text_end
    kept_chunks.append(words.data[cursor:text_end])
    return (
        b"".join(kept_chunks),
        merged,
        sum(span["end"] - span["start"] for span in merged),
    )
