"""Tests for PII detection. All names, addresses and numbers in this module are fictitious."""

import random
import re
from hashlib import sha256

import numpy as np
import pytest

from tests.llm.corpus import assert_preserves_input, documents, generate_text
from tests.support import read_rows
from tillroll.llm.jobs import personal_data_findings
from tillroll.llm.labelers import BASE_KINDS, find_candidates
from tillroll.llm.personal_data import find_personal_data, fit_span_model
from tillroll.llm.weak_supervision import estimate_reliabilities


def digits(value: str) -> list[int]:
    return [int(char) for char in value if char.isdigit()]


def is_card(value: str) -> bool:
    luhn_sum = sum(
        d if i % 2 == 0 else 2 * d - 9 * (d > 4)
        for i, d in enumerate(digits(value)[::-1])
    )
    return 12 <= len(digits(value)) <= 19 and luhn_sum % 10 == 0


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 9 <= len(digits(value)) <= 15),
}


def expected_base_spans(text: str) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_job_detects_injected_pii_without_false_positives(spark, sample_dir):
    rows_by_id = {
        row.doc_id: row for row in personal_data_findings(spark, sample_dir).collect()
    }
    n_docs_with_extra_spans = 0
    for doc in read_rows(sample_dir, "documents"):
        row, spans = rows_by_id[doc["doc_id"]], expected_base_spans(doc["text"])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        counts = [sum(span[0] == kind for span in spans) for kind in PATTERNS]
        assert row[1:6] == (
            *counts,
            sha256(",".join(serialized_spans).encode()).hexdigest(),
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        n_docs_with_extra_spans += row.spans != ",".join(serialized_spans)
    assert n_docs_with_extra_spans == 0 and any(
        row.n_card for row in rows_by_id.values()
    )


def test_base_spans_match_reference_regex_search():
    rng = random.Random(0)
    fragments = [
        *"a_@@...-- +()é0",
        "1",
        "25",
        "256",
        "4242",
        "42424242",
        "b.org",
        "x@y.z",
        "1.2.3",
    ]
    counts_by_kind = dict.fromkeys(BASE_KINDS, 0)
    for _ in range(4000):
        text = "".join(rng.choices(fragments, k=rng.randrange(40)))
        base_spans = [span[:3] for span in find_candidates(text) if span.is_base]
        assert sorted(base_spans) == sorted(expected_base_spans(text)), text
        for kind, *_ in base_spans:
            counts_by_kind[kind] += 1
    assert all(counts_by_kind.values())


def test_scans_long_repetitive_text_in_linear_time():
    for fragment in ("a", "1", "1.", "1 ", "a@", "+1", "A", "Aa", ":a", "_"):
        list(find_candidates(fragment * 40_000 + " @ (at) 1"))


def test_estimates_labeler_reliabilities_without_ground_truth():
    rng = np.random.default_rng(0)
    true_reliabilities = np.array([0.95, 0.85, 0.7, 0.65])
    true_labels = rng.choice([-1, 1], (40_000, 1))
    votes = true_labels * np.where(rng.random((40_000, 4)) < true_reliabilities, 1, -1)
    votes *= rng.random(votes.shape) < 0.7
    estimates = estimate_reliabilities(*np.unique(votes, axis=0, return_counts=True))
    assert estimates == pytest.approx(true_reliabilities, abs=0.02)


def test_classifier_masks_pii_missed_by_base_patterns(spark):
    masked_by_input = {
        "é mail jo.b@example.org now": "é mail <email> now",
        "write to jo (at) example (dot) com": "write to <email>",
        "Ask Dr. Quentin Zarkov or call 555-010-4477.": "Ask Dr. <name> or call <phone>.",
        "Then Maria García, born 12.03.1980, left": "Then <name>, born <birth_date>, left",
        "lives at 12 Elm Tree Road, SSN 123-45-6789": "lives at <address>, SSN <national_id>",
        "account DE89 3704 0044 0532 0130 00": "account <iban>",
        "pay +4242 4242 4242 today": "pay <phone> today",
    }
    clean_texts = [
        "under the Apache License from 2004-01-15",
        "order 1234567890123456 took 10-20 days",
        "The Green Valley lies in the United States",
        generate_text(300, seed=1),
    ]
    docs = documents(spark, [*masked_by_input, *clean_texts])
    rows = sorted(find_personal_data(docs, fit_span_model(docs)).collect())
    assert [row.masked_text for row in rows] == [
        *masked_by_input.values(),
        *clean_texts,
    ]


def test_preserves_edge_case_rows(odd_docs):
    result = find_personal_data(odd_docs, fit_span_model(odd_docs))
    assert_preserves_input(result.where("masked_text <=> text"), odd_docs)


def test_model_trained_on_empty_input_still_masks_base_spans(spark, no_docs):
    model = fit_span_model(no_docs)
    assert find_personal_data(no_docs, model).collect() == []
    result = find_personal_data(documents(spark, ["John Smith at 10.0.0.1"]), model)
    assert result.first().masked_text == "John Smith at <ip>"


def test_masks_matches_without_alphanumeric_characters(spark):
    docs = documents(spark, ["a rose --@--.-- for you", "_@-.-"])
    rows = sorted(find_personal_data(docs, fit_span_model(docs)).collect())
    assert [row.masked_text for row in rows] == ["a rose <email> for you", "<email>"]
