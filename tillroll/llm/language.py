"""Language identification that treats each document as a mixture of languages.

Based on Lui, Lau and Baldwin, "Automatic detection and language identification of multilingual
documents" (2014). Each language is a distribution over byte n-grams, which gives each word a
likelihood. Expectation-maximisation (EM) estimates the share of a document's words in each
language. A language is added to the mixture only if its log-likelihood gain exceeds a penalty.
"""

import string
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillroll.llm.frames import map_texts, share, text_or_empty, with_struct_fields
from tillroll.llm.words import (
    SLICE_BYTES,
    Words,
    make_list_array,
    sizes_to_offsets,
    iter_slices,
    make_struct_array,
)

UNDETERMINED = "und"

# Byte bigrams are counted exactly; byte 4-grams are hashed into buckets.
PAIR_BUCKETS = 1 << 16
HASH_BITS = 17
N_BUCKETS = PAIR_BUCKETS + (1 << HASH_BITS)

# Interpolation weight of the background distribution (the average over all languages).
SMOOTHING = 0.01

# Approximate factor by which overlapping n-grams overcount the same evidence.
OVERLAP = 3

# Cap, in nats, on one word's evidence against a language. Limits outliers such as names and codes.
MAX_WORD_EVIDENCE = 9.0

EM_ITERATIONS = 8

RESULT_TYPE = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"

_NON_LETTER_BYTES = bytes(
    byte for byte in range(128) if chr(byte) not in string.ascii_letters
)
_NON_LETTER_TRANSLATION = bytes.maketrans(
    _NON_LETTER_BYTES, bytes(len(_NON_LETTER_BYTES))
)


@dataclass(frozen=True)
class LanguageModel:
    """N-gram bucket log probabilities and a log prior for each language."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray
    log_priors: np.ndarray


def fit_language_model(
    examples: DataFrame, *, max_languages: int = 256
) -> LanguageModel:
    """Fit a language model from n-gram counts grouped by ``lang``.

    Rows with a null ``lang`` or no letters are ignored, and duplicate rows count each time.
    The model uses under 1 MB per language. Exceeding ``max_languages`` raises ``ValueError``.
    """
    examples = examples.where(col("lang").isNotNull()).select(
        "lang", text_or_empty().alias("text")
    )
    if examples.select("lang").distinct().count() > max_languages:
        raise ValueError(f"lang has more than {max_languages} distinct values")
    partial_counts = examples.mapInArrow(
        _count_ngrams, "lang string, bucket bigint, n bigint"
    )
    totals = (
        partial_counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    )

    languages = totals["lang"].unique().sort()
    counts = np.zeros((len(languages), N_BUCKETS))
    lang_indices = pc.index_in(totals["lang"], languages).to_numpy()
    counts[lang_indices, totals["bucket"].to_numpy()] = totals["n"].to_numpy()
    lang_totals = counts.sum(axis=1)
    lang_probs = counts / lang_totals[:, None]
    background_probs = lang_probs.sum(axis=0) / max(len(languages), 1) + 1 / N_BUCKETS
    return LanguageModel(
        tuple(languages.to_pylist()),
        np.log((1 - SMOOTHING) * lang_probs + SMOOTHING * background_probs).astype(
            np.float32
        ),
        np.log(lang_totals / lang_totals.sum()),
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    *,
    penalty: float = 5.0,
    penalty_per_word: float = 0.02,
) -> DataFrame:
    """Add ``lang_pred``, its ``score``, and ``languages`` with their shares in descending order.

    Each additional language must improve the log likelihood by more than
    ``penalty + penalty_per_word * n_words + log(n_words) / 2`` nats. The score is the largest share
    for a multilingual document, and otherwise the probability of its single language. Ties go to
    the language that sorts first. Null texts and texts without letters get ``und`` with score 0,
    as do all texts if the model has no languages. Only ``text`` is read.
    """
    shared_model = share(docs.sparkSession, model)

    def identify(texts: pa.Array) -> pa.Array:
        return _identify_batch(texts, shared_model.value, penalty, penalty_per_word)

    slice_bytes = 4 * SLICE_BYTES // max(len(model.languages), 8)
    return with_struct_fields(docs, map_texts(identify, RESULT_TYPE, slice_bytes))


def _ngram_buckets(texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Return bucket indices for the n-grams ending at each word byte and trailing separator.

    Also returns the start offset of each word's n-grams and the word count of each text.
    """
    words = Words(pc.utf8_lower(texts), _NON_LETTER_BYTES)
    letters = np.frombuffer(
        words.data.translate(_NON_LETTER_TRANSLATION), dtype=np.uint8
    )
    keep_mask = letters != 0
    keep_mask[words.ends] = True
    stream = letters[keep_mask].tobytes()
    starts = sizes_to_offsets(words.ends - words.starts + 1)[:-1]

    ngrams = np.ndarray(len(stream), "<u4", bytes(3) + stream, strides=1).copy()
    # Mask out bytes before a word's leading separator so n-grams don't cross word boundaries.
    ngrams[starts] &= 0xFF000000
    ngrams[starts + 1] &= 0xFFFF0000
    hashed = (ngrams * np.uint32(0x9E3779B1) >> (32 - HASH_BITS)) + PAIR_BUCKETS
    return (
        [(ngrams >> 16).astype(np.intp), hashed.astype(np.intp)],
        starts,
        words.counts,
    )


def _count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: np.zeros(N_BUCKETS, dtype=np.int64))
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for row_slice in iter_slices(texts):
                for buckets in _ngram_buckets(texts[row_slice])[0]:
                    counts[lang.as_py()] += np.bincount(buckets, minlength=N_BUCKETS)
    for lang, n in counts.items():
        nonzero = np.flatnonzero(n)
        yield pa.record_batch(
            {"lang": pa.repeat(lang, len(nonzero)), "bucket": nonzero, "n": n[nonzero]}
        )


def _identify_batch(
    texts: pa.Array, model: LanguageModel, penalty: float, penalty_per_word: float
) -> pa.Array:
    labels = pa.array([UNDETERMINED, *model.languages])
    shares = np.zeros((len(texts), len(labels)))
    scores = np.zeros(len(texts))
    has_letter = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
        zero_copy_only=False
    )
    if model.languages and has_letter.any():
        buckets, starts, n_words = _ngram_buckets(texts.filter(has_letter))
        log_ratios = _word_log_likelihood_ratios(
            model.log_probabilities, *buckets, starts
        )
        penalties = penalty + penalty_per_word * n_words + np.log(n_words) / 2
        mixtures, scores[has_letter] = select_mixtures(
            log_ratios, n_words, model.log_priors, penalties
        )
        shares[has_letter, 1:] = mixtures.T

    doc_indices, lang_indices = np.nonzero(shares)
    order = np.lexsort((-shares[doc_indices, lang_indices], doc_indices))
    entries = make_struct_array(
        lang=labels.take(lang_indices[order]),
        share=shares[doc_indices, lang_indices][order],
    )
    return make_struct_array(
        lang_pred=labels.take(shares.argmax(axis=1)),
        score=scores,
        languages=make_list_array(entries, np.count_nonzero(shares, axis=1)),
    )


def _word_log_likelihood_ratios(
    log_probabilities: np.ndarray,
    bigrams: np.ndarray,
    fourgrams: np.ndarray,
    starts: np.ndarray,
) -> np.ndarray:
    """Return log likelihoods by language and word, relative to each word's most likely language."""
    log_likelihoods = np.stack(
        [
            np.add.reduceat(row.take(bigrams) + row.take(fourgrams), starts)
            for row in log_probabilities
        ]
    )
    return np.maximum(
        (log_likelihoods - log_likelihoods.max(axis=0)) / OVERLAP, -MAX_WORD_EVIDENCE
    )


def select_mixtures(
    log_ratios: np.ndarray,
    n_words: np.ndarray,
    log_priors: np.ndarray,
    penalties: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Select the language mixture with the highest penalised likelihood for each document.

    Candidates are the best single language and the top-k languages of the full mixture, for k >= 2.
    The full mixture's likelihood also serves as an upper bound to skip documents that can't improve.
    Returns the shares by language and document, and a score for each document.
    """
    monolingual_loglik = np.add.reduceat(
        log_ratios, sizes_to_offsets(n_words)[:-1], axis=1, dtype=np.float64
    )
    log_posterior = monolingual_loglik + log_priors[:, None]
    confidence = 1 / np.exp(log_posterior - log_posterior.max(axis=0)).sum(axis=0)
    shares = (
        np.arange(len(monolingual_loglik))[:, None] == log_posterior.argmax(axis=0)
    ).astype(np.float64)
    best_loglik = monolingual_loglik.max(axis=0)

    likelihoods = np.exp(log_ratios)
    full_mixture, upper_bound = estimate_shares(
        likelihoods, n_words, np.ones_like(shares)
    )
    ranks = np.argsort(np.argsort(-full_mixture, axis=0, kind="stable"), axis=0)
    for n_extra in range(1, len(monolingual_loglik)):
        can_improve = upper_bound - n_extra * penalties > best_loglik
        if not can_improve.any():
            break
        active = np.flatnonzero(can_improve)
        active_likelihoods = likelihoods[:, np.repeat(can_improve, n_words)]
        mixture, loglik = estimate_shares(
            active_likelihoods, n_words[active], ranks[:, active] <= n_extra
        )
        loglik -= n_extra * penalties[active]
        is_better = loglik > best_loglik[active]
        improved = active[is_better]
        shares[:, improved], best_loglik[improved], confidence[improved] = (
            mixture[:, is_better],
            loglik[is_better],
            1,
        )
    return shares, np.minimum(shares.max(axis=0) * confidence, 1)


def estimate_shares(
    likelihoods: np.ndarray, n_words: np.ndarray, language_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM on all documents at once and return their language shares and log likelihoods."""
    doc_offsets = sizes_to_offsets(n_words)[:-1]
    shares = language_mask / language_mask.sum(axis=0)
    for _ in range(EM_ITERATIONS):
        responsibilities = np.repeat(shares.astype(np.float32), n_words, axis=1)
        responsibilities *= likelihoods
        word_likelihoods = responsibilities.sum(axis=0)
        responsibilities /= word_likelihoods
        shares = np.add.reduceat(responsibilities, doc_offsets, axis=1) / n_words
        # Flush tiny shares to zero: they never recover, and subnormal arithmetic is slow.
        shares[shares < 1e-12] = 0
    return shares, np.add.reduceat(
        np.log(word_likelihoods), doc_offsets, dtype=np.float64
    )
