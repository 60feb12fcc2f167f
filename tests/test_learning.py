"""Tests for the machine learning jobs against brute-force results and held-out data."""

import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from random import Random

import pyarrow.parquet as pq
import pytest

from tests.support import NO_BROADCASTS, assert_rows_equal, read_rows
from tillroll.operators.minhash import compute_trigram_signatures
from tillroll.operators.similarity import assign_lsh_buckets, with_signatures
from tillroll.plans.learning.brand_discovery import discover_brand_names
from tillroll.plans.learning.item_labels import learn_item_brand, learn_item_category
from tillroll.plans.learning.receipt_risk import (
    learn_receipt_review_score,
    learn_spend_count_misfits,
)
from tillroll.plans.learning.similar_descriptions import match_similar_descriptions
from tillroll.session import session_settings
from tillroll.sources import scratch

ALTERNATE_PARTITION_CONF = NO_BROADCASTS | {
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def normalize_text(text: str | None) -> str | None:
    return re.sub(r"\s+", " ", (text or "").lower(), flags=re.ASCII).strip(" ") or None


def majority_labels(data_dir: str, label_of) -> dict[str, str | None]:
    labels_by_barcode = defaultdict(list)
    for brand in read_rows(data_dir, "brands"):
        if brand["barcode"] is not None and label_of(brand) is not None:
            labels_by_barcode[brand["barcode"]].append(label_of(brand))
    votes = defaultdict(Counter)
    for item in read_rows(data_dir, "receipt_items"):
        if text := normalize_text(item["description"]):
            votes[text].update(sorted(labels_by_barcode[item["barcode"]])[-1:])
    return {
        text: min(counts, key=lambda label: (-counts[label], label), default=None)
        for text, counts in votes.items()
    }


parametrize_labeling_jobs = pytest.mark.parametrize(
    ("job", "subject", "label_of"),
    [
        pytest.param(
            learn_item_category, "category", lambda b: b["category"], id="category"
        ),
        pytest.param(
            learn_item_brand, "brand", lambda b: normalize_text(b["name"]), id="brand"
        ),
    ],
)


@parametrize_labeling_jobs
def test_held_out_predictions_meet_coverage_and_precision_targets(
    spark, sample_dir, output_dir, job, subject, label_of
):
    rows = job(spark, sample_dir, output_dir=output_dir).collect()
    labels = majority_labels(sample_dir, label_of)
    assert_rows_equal([row[:2] for row in rows], labels.items())
    held_out = [
        (label, prediction) for _, label, is_held_out, prediction in rows if is_held_out
    ]
    assert (
        0.19
        <= len(held_out) / sum(label is not None for label in labels.values())
        <= 0.21
    )

    hits = [
        label == prediction for label, prediction in held_out if prediction is not None
    ]
    (metrics,) = read_rows(output_dir, f"item_{subject}_metrics")
    assert (
        metrics["coverage"]
        == len(hits) / len(held_out)
        >= (0.7 if subject == "brand" else 1)
    )
    assert metrics["precision"] == sum(hits) / len(hits) >= 0.85


@parametrize_labeling_jobs
def test_edge_case_labels_are_partition_independent(
    spark, awkward_dir, job, subject, label_of
):
    result_df = job(spark, awkward_dir)
    labels = majority_labels(awkward_dir, label_of)
    assert_rows_equal(
        result_df.select("description", f"known_{subject}"), labels.items()
    )
    with session_settings(spark, ALTERNATE_PARTITION_CONF):
        assert_rows_equal(job(spark, awkward_dir), result_df)


def test_held_out_labels_do_not_leak_into_training(spark, make_data):
    data_dir = make_data(
        brands=[{"barcode": str(n), "category": f"own label {n}"} for n in range(40)],
        receipt_items=[
            {"barcode": str(n), "description": f"word{n}"} for n in range(40)
        ],
    )
    rows = learn_item_category(spark, data_dir).collect()
    assert sum(row.held_out for row in rows) == 8
    assert all(
        row.held_out == (row.predicted_category != row.known_category) for row in rows
    )


def test_prediction_is_null_without_training_labels(spark, make_data):
    data_dir = make_data(receipt_items=[{"description": "Tea"}])
    assert_rows_equal(
        learn_item_category(spark, data_dir), [("tea", None, False, None)]
    )


def brute_force_similar_pairs(data_dir: str, threshold: float) -> set[tuple]:
    catalogue_barcodes = {
        brand["barcode"] for brand in read_rows(data_dir, "brands")
    } - {None}
    barcodes_by_text = defaultdict(set)
    for item in read_rows(data_dir, "receipt_items"):
        if len(text := normalize_text(item["description"]) or "") >= 3:
            barcodes_by_text[text] |= {item["barcode"]} & catalogue_barcodes
    grams = {
        text: {text[i : i + 3] for i in range(len(text) - 2)}
        for text in barcodes_by_text
    }
    known_barcodes = {
        text: min(codes) for text, codes in barcodes_by_text.items() if codes
    }
    scored_pairs = (
        (
            text,
            other,
            len(grams[text] & grams[other]) / len(grams[text] | grams[other]),
            barcode,
        )
        for text in barcodes_by_text.keys() - known_barcodes.keys()
        for other, barcode in known_barcodes.items()
    )
    return {pair for pair in scored_pairs if pair[2] >= threshold}


@pytest.mark.parametrize(
    ("data", "threshold"), [("sample_dir", 0.8), ("awkward_dir", 0.3)]
)
def test_similar_descriptions_against_brute_force(spark, request, data, threshold):
    data_dir = request.getfixturevalue(data)
    expected = brute_force_similar_pairs(data_dir, threshold)
    actual = match_similar_descriptions(spark, data_dir, threshold=threshold).collect()
    assert len(actual) == len(set(actual)) and set(map(tuple, actual)) <= expected
    assert len(actual) >= 0.99 * len(expected)


def test_similarity_handles_long_short_and_unicode_texts(spark, make_data):
    # Synthetic random text, with variants that diverge only after thousands of characters.
    noise = "".join(Random(0).choices("abcdefghijklmnopqrstuvwxyzé\U0001f600", k=9000))
    known = [noise[:6000], "abc", "aaaa", "abcdef", "ab"]
    unknown = [
        noise[:5990] + "0",
        noise[:3000] + noise[6000:],
        "aaaaaaa",
        "abcdefg",
        "a",
        None,
    ]
    data_dir = make_data(
        brands=[{"barcode": "1"}],
        receipt_items=[{"barcode": "1", "description": text} for text in known]
        + [{"description": text} for text in unknown],
    )
    expected = brute_force_similar_pairs(data_dir, 0.8)
    assert len(expected) == 3
    with session_settings(spark, NO_BROADCASTS):
        assert_rows_equal(match_similar_descriptions(spark, data_dir), expected)


def test_templated_texts_match_without_all_pairs_comparison(spark, make_data):
    # Synthetic texts that differ only in a code, so most pairs fall just below the threshold.
    rng = Random(0)
    template = "unreadable line, please check with your store: "
    codes = [
        "".join(rng.choices("bcdfghjklmnpqvwxz0123456789", k=7)) for _ in range(1200)
    ]
    rows = [(template + code, "1") for code in codes[:600]]
    rows += [(template + code, None) for code in codes[600:]]
    rows += [
        (template + code[:4] + "a" * (n % 9), None)
        for n, code in enumerate(codes[:200])
    ]
    data_dir = make_data(
        brands=[{"barcode": "1"}],
        receipt_items=[
            {"description": text, "barcode": barcode} for text, barcode in rows
        ],
    )
    expected = brute_force_similar_pairs(data_dir, 0.8)
    actual = set(map(tuple, match_similar_descriptions(spark, data_dir).collect()))
    assert actual <= expected and len(actual) >= 0.99 * len(expected) >= 198

    signatures_df = with_signatures(
        spark.createDataFrame(rows[:1200], "text string, tag string"), 0.8
    )
    counts_df = (
        assign_lsh_buckets(signatures_df, 0.8)
        .groupBy("bucket")
        .pivot("is_tagged", [True, False])
        .count()
    )
    (n_comparisons,) = counts_df.selectExpr("sum(`true` * `false`)").first()
    assert n_comparisons < 600 * 600 / 2


def shares_lsh_bucket(*texts: str) -> bool:
    left, right = compute_trigram_signatures(
        list(texts), n_bands=34, band_size=8
    ).to_pylist()
    return any(a == b for a, b in zip(left["buckets"], right["buckets"]))


def test_long_texts_with_shared_vocabulary_yield_few_candidate_pairs(
    spark, make_data, tmp_path, monkeypatch
):
    # Synthetic texts with the same words after a code. Most pairs are somewhat below the threshold.
    rng = Random(0)
    letters = "abcdefghijklmnopqrstuvwxyz"
    words = " ".join("".join(rng.choices(letters, k=6)) for _ in range(21))
    codes = ["".join(rng.choices(letters, k=36 if n % 10 else 17)) for n in range(120)]
    data_dir = make_data(
        brands=[{"barcode": "1"}],
        receipt_items=[
            {"description": f"{code} {words}", "barcode": "1" if n < 60 else None}
            for n, code in enumerate(codes)
        ],
    )
    monkeypatch.setattr(
        scratch, "scratch_folder", lambda _, label: str(tmp_path / label)
    )
    expected = brute_force_similar_pairs(data_dir, 0.8)
    lsh_pairs = [pair for pair in expected if shares_lsh_bucket(*pair[:2])]
    assert (len(expected), len(lsh_pairs)) == (36, 35)
    assert_rows_equal(match_similar_descriptions(spark, data_dir), lsh_pairs)
    assert pq.read_table(tmp_path / "candidates").num_rows < 2 * len(expected)


def test_similarity_threshold_is_inclusive_for_any_text_length(spark, make_data):
    # Synthetic texts with no repeated characters, each paired with a prefix of 4/5 of its trigrams.
    sizes = (5, 60, 65, 80, 85, 125, 130, 160, 165, 1000)
    items = []
    for n, size in enumerate(sizes):
        text = "".join(chr(0x4E00 + 1100 * n + offset) for offset in range(size + 2))
        items += [
            {"description": text, "barcode": "1"},
            {"description": text[: size // 5 * 4 + 2]},
        ]
    data_dir = make_data(brands=[{"barcode": "1"}], receipt_items=items)
    actual = match_similar_descriptions(spark, data_dir).collect()
    assert [row.similarity for row in actual] == [0.8] * len(sizes)


def test_review_scores_meet_auc_target(spark, large_dir, output_dir):
    rows = learn_receipt_review_score(spark, large_dir, output_dir=output_dir).collect()
    negatives = sorted(row.score for row in rows if row.label == 0)
    positives = [row.score for row in rows if row.label == 1]
    u_stat = sum(
        bisect_left(negatives, score) + bisect_right(negatives, score)
        for score in positives
    )
    auc = u_stat / 2 / len(negatives) / len(positives)
    assert auc >= 0.75
    (metrics,) = read_rows(output_dir, "review_score_metrics")
    assert metrics["area_under_roc"] == pytest.approx(auc)


def test_review_scores_ignore_outcomes_of_scored_month(spark, awkward_dir, make_data):
    receipts = read_rows(awkward_dir, "receipts")
    dated_rows = [row for row in receipts if row["date_scanned"]]
    latest_month = max(row["date_scanned"] for row in dated_rows).replace(day=1)
    latest_ids = {
        row["receipt_id"] for row in dated_rows if row["date_scanned"] >= latest_month
    }
    null_outcome = dict.fromkeys(
        ["rewards_receipt_status", "points_earned", "modify_date"]
    )
    masked_dir = make_data(
        receipts=[
            row | null_outcome if row["receipt_id"] in latest_ids else row
            for row in receipts
        ],
        receipt_items=read_rows(awkward_dir, "receipt_items"),
    )
    scores = dict(
        learn_receipt_review_score(spark, awkward_dir).drop("label").collect()
    )
    assert scores.keys() == latest_ids - {None} and all(
        0 < score < 1 for score in scores.values()
    )
    with session_settings(spark, ALTERNATE_PARTITION_CONF):
        assert (
            dict(learn_receipt_review_score(spark, masked_dir).drop("label").collect())
            == scores
        )


def test_review_scores_default_to_half_without_history(spark, make_data):
    statuses = [
        ("a", "FINISHED"),
        ("a", "FLAGGED"),
        ("b", "FINISHED"),
        ("c", "rejected"),
    ]
    receipts = [
        {
            "receipt_id": receipt_id,
            "rewards_receipt_status": status,
            "date_scanned": "2024-03-01",
        }
        for receipt_id, status in statuses
    ]
    scores_df = learn_receipt_review_score(spark, make_data(receipts=receipts))
    assert_rows_equal(scores_df, [("a", 1, 0.5), ("b", 0, 0.5), ("c", None, 0.5)])


@pytest.mark.parametrize(
    "points",
    [
        pytest.param([(1, 1), (2, 900)], id="two rows"),
        pytest.param([(7, 1)] * 50 + [(7, 9000)], id="equal counts"),
        pytest.param([(1, 3)] * 200 + [(7, 21), (1001, 3003)], id="perfect fit"),
    ],
)
def test_degenerate_regression_returns_no_outliers(spark, make_data, points):
    receipts = [
        {"purchased_item_count": n, "total_spent": spend} for n, spend in points
    ]
    assert learn_spend_count_misfits(spark, make_data(receipts=receipts)).isEmpty()


def test_brand_discovery_recovers_held_out_brands(spark, sample_dir, make_data):
    brands = read_rows(sample_dir, "brands")
    items = read_rows(sample_dir, "receipt_items")
    dictionary = read_rows(sample_dir, "brand_dictionary")
    name_by_barcode = {
        brand["barcode"]: normalize_text(brand["name"])
        for brand in brands
        if brand["barcode"]
    }
    item_counts = Counter(name_by_barcode.get(item["barcode"]) for item in items)
    held_out = set(
        sorted(name for name, n in item_counts.items() if name and n >= 5)[::3]
    )
    data_dir = make_data(
        receipt_items=items,
        brands=[row for row in brands if normalize_text(row["name"]) not in held_out],
        brand_dictionary=[
            row
            for row in dictionary
            if normalize_text(row["brand_name"]) not in held_out
        ],
    )
    baseline = {
        row.brand_name for row in discover_brand_names(spark, sample_dir).collect()
    }
    added = {
        row.brand_name for row in discover_brand_names(spark, data_dir).collect()
    } - baseline
    assert not baseline & {
        *name_by_barcode.values(),
        *(normalize_text(row["brand_name"]) for row in dictionary),
    }
    assert len(added & held_out) >= 0.85 * max(len(held_out), len(added))


def test_brand_discovery_excludes_misspellings_abbreviations_and_generic_words(
    spark, make_data
):
    # The misspellings are synthetic.
    prefixes = ["Zorbo Farms"] * 6 + [
        "Zorbo Frams",
        "zrb frms",
        "acne",
        "farms",
        "",
    ] * 2
    names = ["Acme", "Bolt Farms", "Coro Farms"]
    data_dir = make_data(
        brands=[{"barcode": name, "name": name} for name in names],
        receipt_items=[
            {"barcode": name, "description": f"{name} mint tea"} for name in names
        ]
        * 20
        + [
            {"description": f"{text} {word}"}
            for text in prefixes
            for word in ("mint", "tea")
        ],
    )
    assert_rows_equal(
        discover_brand_names(spark, data_dir),
        [("zorbo farms", 12, 2, "zorbo farms mint")],
    )


def test_brand_discovery_finds_short_long_and_digit_prefixed_names(spark, make_data):
    new_names = ["7up", "3m", "jo", "mo", "old mill creek farms"]
    names = ["Acme", "Bolt"]
    data_dir = make_data(
        brands=[{"barcode": name, "name": name} for name in names],
        receipt_items=[
            {"barcode": name, "description": f"{name} mint tea"} for name in names
        ]
        + [
            {"description": f"{name} {word}"}
            for name in new_names
            for word in ("mint", "tea")
        ]
        * 2,
    )
    assert_rows_equal(
        discover_brand_names(spark, data_dir),
        [(n, 4, 2, f"{n} mint") for n in new_names],
    )


@pytest.mark.parametrize(
    "job",
    [
        learn_item_brand,
        learn_receipt_review_score,
        match_similar_descriptions,
        discover_brand_names,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()
