"""Detect and mask personal data (PII) using weak supervision, with no hand-labelled spans.

Regex, gazetteer and context labelers vote on every candidate span in the corpus. Spark counts the
vote patterns, expectation-maximisation estimates each labeler's reliability from those counts, and
the weighted votes train a classifier that also uses each span's shape, words and context.
"""

import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, shiftrightunsigned, xxhash64

from tillroll.llm.boosting import sigmoid
from tillroll.llm.frames import map_texts, share, text_or_empty, with_struct_fields
from tillroll.llm.labelers import KINDS, LABELERS, Candidate, find_candidates
from tillroll.llm.weak_supervision import (
    estimate_reliabilities,
    fit_logistic,
    vote_probabilities,
)
from tillroll.llm.words import iter_slices
from tillroll.sources.scratch import materialize

N_FEATURES = 1 << 16

# Training target for a candidate on which every labeler abstains.
UNSUPPORTED_SPAN_PROBABILITY = 0.02

RESULT_TYPE = (
    "personal_data array<struct<kind: string, start: int, end: int, probability: double, "
    "is_base: boolean>>, masked_text string"
)

_SPAN_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "probability": pa.float64(),
        "is_base": pa.bool_(),
    }
)
_RESULT_ARROW_TYPE = pa.struct(
    {"personal_data": pa.list_(_SPAN_ARROW_TYPE), "masked_text": pa.string()}
)
_VOTE_RECORD_TYPE = "kind string, votes array<tinyint>, features array<int>"
_VOTE_RECORD_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "votes": pa.list_(pa.int8()),
        "features": pa.list_(pa.int32()),
    }
)
_LETTERS_OR_DIGIT = re.compile(r"([^\W\d_]+)|\d")


@dataclass(frozen=True)
class SpanModel:
    """Each labeler's estimated reliability, and the classifier's weight for each hashed feature."""

    reliabilities: dict[str, float]
    weights: np.ndarray


def fit_span_model(docs: DataFrame, *, max_examples: int = 50_000) -> SpanModel:
    """Fit a span classifier from the labelers' votes on all texts in ``docs``.

    Reliabilities are estimated from all candidates. The classifier is trained on at most
    ``max_examples`` distinct candidates, sampled by hash to balance rare and common vote patterns.
    Only votes and hashed features leave the tasks, never a span's text. A corpus without
    candidates produces a model that accepts nothing.
    """
    vote_records = docs.select(text_or_empty().alias("text")).mapInArrow(
        _cast_votes, _VOTE_RECORD_TYPE
    )
    vote_records = materialize(
        vote_records.groupBy("kind", "votes", "features").count(), "ballots"
    )

    # Safe to collect: there are at most 3 ** len(LABELERS) vote patterns per kind.
    patterns = vote_records.groupBy("kind", "votes").agg(F.sum("count").alias("n"))
    pattern_counts = patterns.toArrow()
    reliabilities = estimate_reliabilities(
        _vote_matrix(pattern_counts), pattern_counts["n"].to_numpy()
    )

    sample_key = shiftrightunsigned(xxhash64("features"), 1).cast("double") * col("n")
    examples = vote_records.join(broadcast(patterns), ["kind", "votes"])
    examples = examples.orderBy(sample_key, "features").limit(max_examples).toArrow()
    votes = _vote_matrix(examples)
    weights = fit_logistic(
        pc.list_flatten(examples["features"]).to_numpy(),
        pc.list_value_length(examples["features"]).to_numpy(),
        np.where(
            votes.any(axis=1),
            vote_probabilities(votes, reliabilities),
            UNSUPPORTED_SPAN_PROBABILITY,
        ),
        N_FEATURES,
    )
    labeler_names = [labeler.__name__ for labeler in LABELERS]
    return SpanModel(dict(zip(labeler_names, reliabilities.tolist())), weights)


def find_personal_data(
    docs: DataFrame, model: SpanModel, *, threshold: float = 0.5
) -> DataFrame:
    """Add ``personal_data`` (detected spans) and ``masked_text`` (spans replaced by ``<kind>``).

    Each span has a ``kind``, a ``start`` and exclusive ``end`` as zero-based code point offsets, and
    the classifier's ``probability``. Email addresses, IPv4 addresses, Luhn-valid card numbers and
    international phone numbers are always reported, with ``is_base`` set, and may overlap. Any other
    candidate is included if its probability exceeds ``threshold`` and it overlaps no base span or
    higher-probability span. Spans are sorted by start, then in ``KINDS`` order. Null and empty texts
    have no spans and are left unchanged. Only ``text`` is read.
    """
    shared_weights = share(docs.sparkSession, model.weights)

    def detect(texts: pa.Array) -> pa.Array:
        predictions = (
            (text, _predict_spans(text, shared_weights.value, threshold))
            for text in texts.to_pylist()
        )
        return pa.array(
            [(spans, _mask_spans(text, spans)) for text, spans in predictions],
            _RESULT_ARROW_TYPE,
        )

    annotated_docs = with_struct_fields(docs, map_texts(detect, RESULT_TYPE))
    return annotated_docs.withColumn("masked_text", coalesce("masked_text", "text"))


def _cast_votes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            spans = chain.from_iterable(
                map(find_candidates, batch["text"][row_slice].to_pylist())
            )
            vote_records = [
                (span.kind, *_extract_votes_and_features(span)) for span in spans
            ]
            yield pa.RecordBatch.from_struct_array(
                pa.array(vote_records, _VOTE_RECORD_ARROW_TYPE)
            )


def _vote_matrix(table: pa.Table) -> np.ndarray:
    return pc.list_flatten(table["votes"]).to_numpy().reshape(-1, len(LABELERS))


def _extract_votes_and_features(span: Candidate) -> tuple[list[int], list[int]]:
    """Return the labeler votes and hashed classifier features for a span."""
    votes = [labeler(span) for labeler in LABELERS]
    shape = _LETTERS_OR_DIGIT.sub(lambda match: "a" if match[1] else "9", span.value)
    features = [
        f"votes {votes}",
        f"shape {shape}",
        *(f"vote {i} {vote}" for i, vote in enumerate(votes) if vote),
        f"head {span.words[0]}",
        f"tail {span.words[-1]}",
        *(f"before {word}" for word in span.before[-2:]),
        *(f"after {word}" for word in span.after[:1]),
    ]
    return votes, [
        zlib.crc32(f"{span.kind} {feature}".encode()) % N_FEATURES
        for feature in features
    ]


def _predict_spans(text: str, weights: np.ndarray, threshold: float) -> list[tuple]:
    scored = [
        (span, sigmoid(weights[_extract_votes_and_features(span)[1]].sum()))
        for span in find_candidates(text)
    ]
    scored.sort(key=lambda pair: (not pair[0].is_base, -pair[1]))
    spans = []
    is_covered = bytearray(len(text) if scored else 0)
    for span, probability in scored:
        if (
            span.is_base
            or probability > threshold
            and 1 not in is_covered[span.start : span.end]
        ):
            is_covered[span.start : span.end] = b"\1" * (span.end - span.start)
            spans.append((span.kind, span.start, span.end, probability, span.is_base))
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def _mask_spans(text: str, spans: list[tuple]) -> str | None:
    """Replace each span with ``<kind>``, merging overlaps. Return None if there are no spans."""
    parts, pos = [], 0
    for kind, start, end, *_ in spans:
        if start >= pos:
            parts += [text[pos:start], f"<{kind}>"]
        pos = max(pos, end)
    return "".join([*parts, text[pos:]]) if spans else None
