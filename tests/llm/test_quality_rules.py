import random
import re
from collections import Counter

import numpy as np

from tests.llm.corpus import assert_preserves_input, documents, odd_rows, generate_text
from tests.support import assert_rows_equal, physical_plan, read_rows
from tillroll.llm.jobs import quality_rule_verdicts
from tillroll.llm.quality_rules import QualityRule, apply_quality_rules

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_job_matches_brute_force_counts_and_quality_labels(spark, sample_dir):
    rows_by_id = {
        row.doc_id: row for row in quality_rule_verdicts(spark, sample_dir).collect()
    }
    for doc in read_rows(sample_dir, "documents"):
        n_words, *_, n_repeated = expected = counts(doc["text"])
        fails_base_rules = n_words < 20 or 100 * n_repeated > 30 * n_words
        assert rows_by_id[doc["doc_id"]][1:7] == (*expected, fails_base_rules)
        assert not (fails_base_rules and rows_by_id[doc["doc_id"]].kept)
    labeled_rows = [
        (rows_by_id[row["doc_id"]], row["quality"])
        for row in read_rows(sample_dir, "labels")
    ]
    assert (
        np.mean(
            [row.kept == label for row, label in labeled_rows if not row.base_failed]
        )
        >= 0.98
    )


def test_counts_match_brute_force_on_repetitive_texts(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "a ", "b\t", "é😀 ", "\n", "\r\n", "<#> ", " "]
    texts = ["".join(rng.choices(fragments, k=n)) for n in range(200)]
    texts += ["a " * n for n in (7, 8, 9)]
    result = apply_quality_rules(documents(spark, texts)).select(
        "doc_id", *COUNT_COLUMNS
    )
    assert_rows_equal(
        result, [(doc_id, *counts(text)) for doc_id, text in enumerate(texts)]
    )


def test_each_rule_flags_only_its_own_violation(spark):
    lines = [generate_text(12, seed).replace("\n", " ") for seed in range(10)]
    clean_text = " ".join(lines)
    texts_by_rule = {
        "length": "the text is short",
        "repeated_words": f"{clean_text} {clean_text}",
        "word_length": " ".join(f"the {n:040}" for n in range(20)),
        "symbols": clean_text.replace(" of ", " ### ### of "),
        "stop_words": " ".join(f"word{n}" for n in range(30)),
        "repeated_lines": "".join(f"{line}\nmenu\nhome\n" for line in lines),
        "bullet_lines": "\n".join(f" - {line}" for line in lines),
        "cut_off_lines": "\n".join(f"{line}… " for line in lines),
    }
    *rejected_rows, clean_row = sorted(
        apply_quality_rules(
            documents(spark, [*texts_by_rule.values(), clean_text])
        ).collect()
    )
    assert [(row.failed_rules, row.kept) for row in rejected_rows] == [
        ([name], False) for name in texts_by_rule
    ]
    assert clean_row.kept


def test_custom_rule_bounds_are_inclusive(spark):
    rules = [QualityRule("some", "n_symbols", "n_words", at_least=0.5, at_most=1)]
    result = apply_quality_rules(
        documents(spark, ["a b c#", "a b#", "a#", "a##", ""]), rules
    )
    assert [row.kept for row in sorted(result.collect())] == [
        False,
        True,
        True,
        False,
        True,
    ]


def test_preserves_edge_case_rows_with_projection_only_plan(odd_docs, no_docs):
    result = apply_quality_rules(odd_docs)
    assert not re.search("Exchange|Python|Arrow|Generate", physical_plan(result))
    assert_preserves_input(result, odd_docs)
    assert_rows_equal(
        result.select("doc_id", *COUNT_COLUMNS),
        [(doc_id, *counts(text)) for doc_id, text in odd_rows()],
    )
    assert apply_quality_rules(no_docs).collect() == []
