"""All credentials in this module are synthetic test data."""

import base64
import math
import random
import re
import string
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import assert_preserves_input, documents
from tests.support import assert_rows_equal, physical_plan, read_rows
from tillroll.llm.jobs import secret_findings
from tillroll.llm.secret_scan import max_window_entropy, scan_secrets

# Secret kind -> (regex, capture group to measure, minimum length of that group).
PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}


def pattern_spans(text: str) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def scan_texts(spark, texts, **options) -> list[list[tuple]]:
    rows = sorted(scan_secrets(documents(spark, texts), **options).collect())
    return [list(map(tuple, row.secrets)) for row in rows]


def test_job_reports_only_seeded_secrets(spark, sample_dir):
    expected = []
    for row in read_rows(sample_dir, "documents"):
        spans = pattern_spans(row["text"])
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in PATTERNS]
        expected.append(
            (
                row["doc_id"],
                *counts,
                sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    result_df = secret_findings(spark, sample_dir)
    assert any(row[-1] for row in expected)
    assert not re.search("Python|Arrow", physical_plan(result_df))
    assert_rows_equal(result_df, expected)


def test_pattern_spans_match_python_regex_search(spark):
    rng = random.Random(0)
    parts = ["token", "SeCreT", "api_key", "=", ": ", '"', " ", "😀", "\n"]
    parts += ["AKIA", "Q7" * 6, "0f" * 8]
    texts = ["".join(rng.choices(parts, k=rng.randrange(120))) for _ in range(300)]
    texts += ["token=secret: abcdefghij", "é " + "password=hunter2hunter2 " * 3000]
    actual = [
        [span for span in spans if span[0] != "entropy"]
        for spans in scan_texts(spark, texts)
    ]
    assert actual == list(map(pattern_spans, texts))


def test_sliding_window_entropy_matches_brute_force(spark):
    def entropy(window: str) -> float:
        return -sum(n / 8 * math.log2(n / 8) for n in Counter(window).values())

    rng = random.Random(1)
    texts = [
        "".join(rng.choices("abcdef", [9, 5, 3, 1, 1, 1], k=n)) for n in range(1, 60)
    ]
    entropy_df = documents(spark, texts).select(
        "doc_id", max_window_entropy(col("text"), "abcdef", 8)
    )
    expected = [
        max((entropy(t[i : i + 8]) for i in range(len(t) - 7)), default=None)
        for t in texts
    ]
    assert [
        max_entropy for _, max_entropy in sorted(entropy_df.collect())
    ] == pytest.approx(expected, abs=1e-9)


def test_early_stopping_preserves_threshold_result(spark):
    rng = random.Random(3)
    texts = [
        "".join(rng.choices("abcdef", [9, 5, 3, 1, 1, 1], k=30)) for _ in range(200)
    ]
    entropy_cols = [
        max_window_entropy(col("text"), "abcdef", 8, threshold)
        for threshold in (2.1, math.inf)
    ]
    flags_df = documents(spark, texts).select(
        *(entropy >= 2.1 for entropy in entropy_cols)
    )
    assert set(map(tuple, flags_df.collect())) == {(True, True), (False, False)}


def test_reports_each_line_of_long_base64_attachment_once(spark):
    lines = base64.encodebytes(random.Random(4).randbytes(57 * 3000)).decode().split()
    text = "".join(
        f"{'token=' if n % 3 else 'line: '}{line}\n" for n, line in enumerate(lines)
    )
    actual = [
        span
        for span in scan_texts(spark, [text], allow_list=[])[0]
        if span[0] != "access"
    ]
    assert actual == [
        (
            ("assign", 83 * n, 83 * n + 82)
            if n % 3
            else ("entropy", 83 * n + 6, 83 * n + 82)
        )
        for n in range(len(lines))
    ]


def test_detects_random_keys_for_each_alphabet(spark):
    rng = random.Random(2)
    alphabets = [
        "0123456789ABCDEF",
        string.ascii_uppercase + "234567",
        string.printable[:62],
    ]
    keys = [
        "".join(rng.choices(alphabet, k=40))
        for alphabet in alphabets
        for _ in range(50)
    ]
    findings = scan_texts(spark, [f"é use {key} here" for key in keys])
    assert findings.count([("entropy", 6, 46)]) >= 0.97 * len(keys)


def test_allow_list_suppresses_only_entropy_spans(spark):
    benign_texts = [
        "Donaudampfschifffahrtsgesellschaft thequickbrownfoxjumpsoverlazydogs",
        "see src/main/java/org/QuickBrownFoxFactory2/build_output",
        "id 3f2b8c1e-9d47-4a65-b0c3-7e51f6a8d294",
        "EXAMPLEq8Zr3LmX0vB7nT2kWp9Ys",
    ]
    assert scan_texts(spark, [*benign_texts, "token=example123"]) == [
        [],
        [],
        [],
        [],
        [("assign", 0, 16)],
    ]
    assert all(scan_texts(spark, benign_texts, allow_list=[]))


def test_preserves_edge_case_rows_and_empty_input(odd_docs, no_docs):
    assert_preserves_input(scan_secrets(odd_docs).where("size(secrets) = 0"), odd_docs)
    assert scan_secrets(no_docs).collect() == []
