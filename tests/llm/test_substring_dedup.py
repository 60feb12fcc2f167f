import random

import pytest

from tests.llm.corpus import assert_preserves_input, odd_rows, generate_text, table
from tests.support import NO_BROADCASTS, assert_matches_sql, assert_rows_equal
from tillroll.llm.jobs import repeated_passage_removal
from tillroll.llm.substring_dedup import remove_repeated_passages
from tillroll.llm.suffix_automaton import SuffixAutomaton
from tillroll.session import session_settings


def brute_force_dedup(rows: list[tuple], min_words: int) -> list[tuple]:
    """Return the document ID, removed word count and remaining words for each row."""
    tokenized = [
        (doc_id, tuple((text or "").encode().split())) for doc_id, text in rows
    ]
    first_doc_by_ngram, expected = {}, []
    for doc_id, words in sorted(tokenized, key=lambda row: (row[0] is None, row[0])):
        removed = set()
        for start in range(len(words) - min_words + 1):
            if (
                first_doc_by_ngram.setdefault(words[start : start + min_words], doc_id)
                != doc_id
            ):
                removed.update(range(start, start + min_words))
        expected.append(
            (
                doc_id,
                len(removed),
                *(w for i, w in enumerate(words) if i not in removed),
            )
        )
    return expected


def collect_dedup_results(df) -> list[tuple]:
    return [
        (r.doc_id, r.n_removed, *(r.kept_text or "").encode().split())
        for r in df.collect()
    ]


def test_job_matches_reference_sql(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    result_df = repeated_passage_removal(spark, data_dir)
    assert_matches_sql(result_df, "repeated_passage_removal", data_dir)
    assert result_df.where("n_removed BETWEEN 1 AND n_words - 1").count() > 0


@pytest.mark.parametrize("seed", range(20))
def test_matching_statistics_equal_brute_force_suffix_search(seed):
    rng = random.Random(seed)
    *passages, query = ("".join(rng.choices("abc", [6, 3, 1], k=40)) for _ in range(5))
    automaton = SuffixAutomaton()
    for doc_id, passage in enumerate(passages):
        automaton.add(doc_id, [char.encode() for char in passage])
    automaton = SuffixAutomaton.from_bytes(automaton.to_bytes())
    for doc_id in range(5):
        prior_text = "|".join(passages[:doc_id])
        expected = [
            max(n for n in range(end + 1) if query[end - n : end] in prior_text)
            for end in range(1, 41)
        ]
        assert (
            list(automaton.matching_statistics(doc_id, map(str.encode, query)))
            == expected
        )


def test_skewed_and_regular_shards_match_brute_force(spark):
    rng = random.Random(5)

    def generate_filler(n_words: int) -> str:
        return " ".join(rng.choices("abcdefG", k=n_words))

    shared_passage = generate_text(14, seed=6)
    long_text = generate_text(9000, seed=7)
    texts = [
        f"{generate_filler(12)} {shared_passage} {generate_filler(12)}"
        for _ in range(300)
    ]
    texts += [
        generate_text(40, seed=n // 3) + f" {n} " + generate_text(15, seed=n // 2)
        for n in range(100, 160)
    ]
    texts += [
        long_text,
        long_text.replace("kalo ", "other "),
        "z " * 5000,
        "y z " + "z " * 30,
        *texts[:20],
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    with session_settings(spark, NO_BROADCASTS):
        options = {"min_words": 9, "shard_words": 150, "broadcast_words": 600}
        deduped_df = remove_repeated_passages(table(spark, rows), **options)
        assert_rows_equal(collect_dedup_results(deduped_df), brute_force_dedup(rows, 9))


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [
        (1, "a b c d"),
        (2, " x\n\na  b\tc y\nb c d"),
        (3, "p q r p q r"),
        (4, "A b c"),
    ]
    deduped_df = remove_repeated_passages(table(spark, rows), min_words=3)
    assert sorted(deduped_df.select("doc_id", "kept_text", "removed").collect()) == [
        (1, "a b c d", []),
        (2, " x\n\ny\n", [(1, 4), (5, 8)]),
        (3, "p q r p q r", []),
        (4, "A b c", []),
    ]


def test_preserves_edge_case_rows(odd_docs):
    deduped_df = remove_repeated_passages(odd_docs)
    assert_preserves_input(deduped_df, odd_docs)
    assert_rows_equal(
        collect_dedup_results(deduped_df), brute_force_dedup(odd_rows(), 50)
    )


def test_empty_input_returns_no_rows(no_docs):
    assert remove_repeated_passages(no_docs).collect() == []
