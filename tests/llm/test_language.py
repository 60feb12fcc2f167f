import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import assert_preserves_input, documents
from tests.support import read_rows
from tillroll.llm.jobs import document_languages, read_documents
from tillroll.llm.language import (
    estimate_shares,
    fit_language_model,
    identify_languages,
)


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return fit_language_model(read_documents(spark, sample_dir).where("doc_id >= 200"))


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    lang_by_id = {
        row["doc_id"]: row["lang"] for row in read_rows(sample_dir, "documents")
    }
    rows = document_languages(spark, sample_dir).collect()
    held_out = [row for row in rows if row.held_out]
    assert len(rows) == len(lang_by_id) and all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean([row.lang_pred == lang_by_id[row.doc_id] for row in held_out]) >= 0.99
    )
    assert np.mean([row.n_languages == 1 for row in held_out]) >= 0.9


def test_estimates_language_shares_in_multilingual_documents(spark, sample_dir, model):
    held_out = [
        row for row in read_rows(sample_dir, "documents") if row["doc_id"] < 200
    ]
    words_by_lang = {
        lang: [
            w
            for row in held_out
            if row["lang"] == lang
            for w in row["text"].split()[:20]
        ]
        for lang in model.languages
    }
    mixtures = [{"en": 300}, {"de": 210, "fr": 90}, {"es": 150, "en": 100, "de": 50}]
    texts = [
        " ".join(w for lang, n in mix.items() for w in words_by_lang[lang][:n])
        for mix in mixtures
    ]
    rows = (
        identify_languages(documents(spark, texts), model).orderBy("doc_id").collect()
    )
    for row, mixture in zip(rows, mixtures, strict=True):
        assert [entry.lang for entry in row.languages] == list(mixture)
        expected_shares = [n / 300 for n in mixture.values()]
        assert [entry.share for entry in row.languages] == pytest.approx(
            expected_shares, abs=0.07
        )


def test_estimate_shares_matches_grid_search():
    likelihoods = np.array(
        [[1, 1, 1, 0.05, 0.1], [0.02, 0.1, 0.3, 1, 1]], dtype=np.float32
    )
    grid = np.linspace(0, 1, 1001)
    grid_scores = np.log(
        np.outer(grid, likelihoods[0]) + np.outer(1 - grid, likelihoods[1])
    ).sum(axis=1)
    shares, log_likelihood = estimate_shares(
        likelihoods, np.array([5]), np.ones((2, 1))
    )
    assert (shares[0, 0], log_likelihood[0]) == pytest.approx(
        (grid[grid_scores.argmax()], grid_scores.max()), abs=0.002
    )


def test_texts_without_letters_are_undetermined(spark, model):
    docs = documents(spark, [None, "", "12 + 3.5 €", "😀 …", "中文", "a"])
    rows = identify_languages(docs, model).orderBy("doc_id").collect()
    assert [(row.lang_pred, row.score, row.languages) for row in rows[:4]] == [
        ("und", 0, [])
    ] * 4
    assert all(row.lang_pred in model.languages for row in rows[4:])


def test_trains_on_and_preserves_edge_case_rows(odd_docs):
    fitted_model = fit_language_model(odd_docs)
    assert fitted_model.languages == ("en",)
    assert_preserves_input(identify_languages(odd_docs, fitted_model), odd_docs)


def test_handles_empty_input_and_empty_training_set(odd_docs, no_docs, model):
    assert identify_languages(no_docs, model).collect() == []
    predictions = identify_languages(odd_docs, fit_language_model(no_docs))
    assert predictions.select("lang_pred", "score").distinct().collect() == [("und", 0)]


def test_raises_when_max_languages_is_exceeded(odd_docs):
    with pytest.raises(ValueError, match="more than 3"):
        fit_language_model(
            odd_docs.withColumn("lang", F.hex("doc_id")), max_languages=3
        )
