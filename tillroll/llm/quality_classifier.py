"""Quality scoring with gradient-boosted trees trained on document-level statistics."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from tillroll.llm.boosting import GradientBoostedTrees, fit_boosted_trees
from tillroll.llm.frames import map_texts
from tillroll.llm.stop_words import STOP_WORDS
from tillroll.llm.words import (
    SLICE_ROWS,
    Words,
    run_start_mask,
    make_list_array,
    window_hashes,
)
from tillroll.sources.scratch import materialize

# The fraction of a text's bytes in each of these classes is used as a feature.
BYTE_CLASSES = {
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "sentence_marks": b".,;:",
    "symbols": b"!?#*$%&|<>{}[]\\^~=_@",
    "non_ascii": bytes(range(128, 256)),
}

# The fraction of duplicate word n-grams of each of these sizes is used as a feature.
NGRAM_SIZES = (1, 3, 8)

STATISTICS = (
    "n_words",
    "word_length",
    "words_per_line",
    "short_words",
    "stop_words",
    "repeated_lines",
    *(f"repeated_{n}_word_phrases" for n in NGRAM_SIZES),
    *BYTE_CLASSES,
)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 50_000,
    **boosting_params: float,
) -> GradientBoostedTrees:
    """Fit a classifier that predicts ``labels.quality`` (0 or 1) from text, joining on ``doc_id``.

    At most ``max_examples`` labelled documents are sampled by a hash of their ids; only those ids
    are broadcast and only their statistics collected. Labels without an id, a quality or a matching
    document are ignored, and multiple labels for one id are averaged. Rows are deduplicated.
    With no labels, every text scores 0.5. ``boosting_params`` are passed to ``fit_boosted_trees``.
    """
    avg_labels = (
        labels.where(col("quality").isin(0, 1)).groupBy("doc_id").agg(avg("quality"))
    )
    matched_labels = avg_labels.toDF("doc_id", "quality").join(
        docs.select("doc_id").distinct(), "doc_id"
    )
    sampled_labels = materialize(
        matched_labels.orderBy(xxhash64("doc_id")).limit(max_examples), "examples"
    )

    def extract_features(texts: pa.Array) -> pa.Array:
        return make_list_array(
            document_statistics(texts).ravel(), np.full(len(texts), len(STATISTICS))
        )

    examples = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select(
            "doc_id",
            "quality",
            map_texts(extract_features, "array<float>").alias("statistics"),
        )
        .distinct()
        .orderBy(xxhash64("doc_id"), "statistics")
        .limit(max_examples)
        .toArrow()
    )
    features = (
        pc.list_flatten(examples["statistics"]).to_numpy().reshape(-1, len(STATISTICS))
    )
    return fit_boosted_trees(
        features, examples["quality"].to_numpy(), **boosting_params
    )


def quality_score(model: GradientBoostedTrees) -> Column:
    """Return the probability that ``text`` is high quality. Null is scored as an empty string."""
    return map_texts(
        lambda texts: pa.array(model.predict(document_statistics(texts))), "double"
    )


def drop_low_quality(
    docs: DataFrame, model: GradientBoostedTrees, *, min_score: float = 0.3
) -> DataFrame:
    """Filter to rows whose text scores at least ``min_score``, leaving their columns unchanged."""
    return docs.where(quality_score(model) >= min_score)


def document_statistics(texts: pa.Array) -> np.ndarray:
    """Compute ``STATISTICS`` for up to ``SLICE_ROWS`` texts, one row each. Empty texts get zeros."""
    words, lines = Words(texts), Words(texts, b"\n")
    hashes = words.hashes()
    word_lengths = words.ends - words.starts
    n_words = np.maximum(words.counts, 1)
    n_lines = np.maximum(lines.counts, 1)
    stop_word_hashes = pa.array(Words(pa.array([" ".join(STOP_WORDS)])).hashes())

    def mean_over_words(values: np.ndarray) -> np.ndarray:
        return np.bincount(words.owners, values, len(texts)) / n_words

    def duplicate_ngram_fraction(n: int) -> np.ndarray:
        starts = words.window_starts(n)
        ngram_hashes = window_hashes(hashes, n)[starts]
        return (
            _count_duplicate_hashes(ngram_hashes, words.owners[starts], len(texts))
            / n_words
        )

    def byte_fraction(byte_class: bytes) -> np.ndarray:
        cumulative_counts = np.searchsorted(
            np.flatnonzero(words.is_among(byte_class)), words.offsets
        )
        return np.diff(cumulative_counts) / np.diff(words.offsets)

    columns = [
        words.counts,
        mean_over_words(word_lengths),
        words.counts / n_lines,
        mean_over_words(word_lengths <= 3),
        mean_over_words(
            pc.is_in(hashes, stop_word_hashes).to_numpy(zero_copy_only=False)
        ),
        _count_duplicate_hashes(lines.hashes(), lines.owners, len(texts)) / n_lines,
        *map(duplicate_ngram_fraction, NGRAM_SIZES),
        *map(byte_fraction, BYTE_CLASSES.values()),
    ]
    return np.column_stack(columns).astype(np.float32)


def _count_duplicate_hashes(
    hashes: np.ndarray, doc_indices: np.ndarray, n_texts: int
) -> np.ndarray:
    """Count the duplicate hashes within each text, excluding first occurrences."""
    index_bits = SLICE_ROWS.bit_length()
    keys = np.sort(
        doc_indices.view(np.uint64) << (64 - index_bits) | hashes >> index_bits
    )
    return np.bincount(doc_indices[~run_start_mask(keys)], minlength=n_texts)
