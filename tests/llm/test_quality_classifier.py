import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import assert_preserves_input
from tests.support import assert_rows_equal, read_rows
from tillroll.llm.boosting import fit_boosted_trees
from tillroll.llm.jobs import quality_scores
from tillroll.llm.quality_classifier import (
    STATISTICS,
    document_statistics,
    drop_low_quality,
    fit_quality_model,
    quality_score,
)


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    labels = read_rows(sample_dir, "labels")
    label_by_id = {row["doc_id"]: row["quality"] for row in labels}
    rows = quality_scores(spark, sample_dir).collect()
    is_correct = [
        r.predicted == label_by_id[r.doc_id]
        for r in rows
        if r.held_out and r.doc_id in label_by_id
    ]
    assert np.mean(is_correct) >= 0.95 and all(0 <= row.score <= 1 for row in rows)

    for row in labels:
        row["quality"] ^= zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    assert_rows_equal(quality_scores(spark, str(tmp_path)), rows)


def test_boosted_trees_learn_xor_and_match_reference_traversal():
    rows = np.random.default_rng(0).random((3000, 4))
    labels = ((rows[:, 0] > 0.3) ^ (rows[:, 2] > 0.6)).astype(float)
    model = fit_boosted_trees(rows[:2000], labels[:2000], depth=3)
    assert np.mean((model.predict(rows[2000:]) > 0.5) == labels[2000:]) > 0.97

    for row in rows[:20]:
        log_odds = model.base
        for features, thresholds, leaves in zip(
            model.features, model.thresholds, model.leaves
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
            log_odds += leaves[node - len(features)]
        assert model.predict(row[None])[0] == pytest.approx(1 / (1 + np.exp(-log_odds)))


def test_document_statistics_match_hand_computed_values():
    empty_stats, stats, _ = document_statistics(
        pa.array(["", "the Cat!\nthe Cat!\n42nd", "the Cat!"])
    )
    assert not empty_stats.any()
    assert dict(zip(STATISTICS, stats, strict=True)) == pytest.approx(
        dict.fromkeys(STATISTICS, 0)
        | {
            "n_words": 5,
            "word_length": 3.6,
            "words_per_line": 5 / 3,
            "short_words": 0.4,
        }
        | {"stop_words": 0.4, "repeated_lines": 1 / 3, "repeated_1_word_phrases": 0.4}
        | {"upper_case": 2 / 23, "digits": 2 / 23, "symbols": 2 / 23}
    )


def test_edge_case_rows_and_labels_produce_valid_scores(spark, odd_docs):
    label_rows = [
        (1, 0),
        (5, 1),
        (5, 0),
        (5, None),
        (None, 1),
        (8, 1),
        (9, 7),
        (404, 0),
    ]
    labels = spark.createDataFrame(label_rows, "doc_id bigint, quality int").coalesce(1)
    scored = odd_docs.withColumn(
        "score", quality_score(fit_quality_model(odd_docs, labels))
    )
    assert_preserves_input(scored.where("score BETWEEN 0 AND 1"), odd_docs)


def test_keeps_all_documents_when_labels_are_empty(odd_docs, no_docs):
    model = fit_quality_model(no_docs, no_docs.selectExpr("doc_id", "1 AS quality"))
    assert_rows_equal(drop_low_quality(odd_docs, model), odd_docs)
    assert drop_low_quality(no_docs, model).collect() == []
