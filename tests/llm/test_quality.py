"""Test quality ranking with known model weights, edge-case input and held-out labels."""

import random

import numpy as np
import pandas as pd
import pytest

from crestline.llm.quality import classify_quality, fit_ranker
from crestline.llm.queries import quality_scores, read_corpus_table
from crestline.llm.text_features import FEATURES, extract_text_features
from tests.compare import assert_rows_equal
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, generate_words

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_ranker_recovers_weights_from_simulated_preferences(spark):
    rng = np.random.default_rng(1)
    features = rng.normal(size=(500, len(FEATURES)))
    weights = np.zeros(len(FEATURES))
    weights[:3] = 1.5, -1.0, 0.5
    a, b = rng.integers(500, size=(2, 20_000))
    a_wins = rng.logistic(size=len(a)) < (features[a] - features[b]) @ weights
    pairs_pdf = pd.DataFrame(
        {"winner_id": np.where(a_wins, a, b), "loser_id": np.where(a_wins, b, a)}
    )
    features_pdf = pd.DataFrame({"doc_id": range(500), "features": features.tolist()})
    ranker = fit_ranker(
        spark.createDataFrame(features_pdf), spark.createDataFrame(pairs_pdf)
    )
    assert ranker.weights == pytest.approx(weights, abs=0.1)


def test_feature_ratios_are_computed_independently_per_document(spark):
    rows = [(0, "b a"), (1, "A a a a\n### b."), (2, "b. b."), (3, "A a a a\n### b.")]
    features_by_id = dict(
        extract_text_features(create_documents_df(spark, rows).coalesce(1)).collect()
    )
    ratios = {
        name: value**2 for name, value in zip(FEATURES, features_by_id[1], strict=True)
    }
    expected = {
        "capital_bytes": 1 / 14,
        "symbol_bytes": 3 / 14,
        "unlettered_words": 1 / 6,
    }
    expected |= {
        "doubled_words": 3 / 6,
        "repeated_words": 3 / 6,
        "repeated_trigrams": 1 / 6,
    }
    assert {name: ratios[name] for name in expected} == pytest.approx(expected)
    assert features_by_id[1] == features_by_id[3]


@pytest.fixture(scope="module")
def corpus(spark):
    """Return synthetic prose and low-quality documents, with labels for half of each class."""
    rng = random.Random(2)
    texts = [
        (" " if i % 4 else "### ").join(generate_words(rng, 20 + i)) for i in range(200)
    ]
    rows = [
        *enumerate([*texts, *EDGE_CASE_TEXTS, "very long " * 200_000]),
        (1, texts[1]),
    ]
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(100)]
    labels += [(1, 1), (100, None), (-5, 0), (None, 0)]
    return create_documents_df(spark, rows), spark.createDataFrame(
        labels, LABELS_SCHEMA
    )


def test_rejects_low_quality_documents_and_scores_edge_cases(corpus):
    results = classify_quality(*corpus).collect()
    assert len(results) == 202 + len(EDGE_CASE_TEXTS)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in results
    )
    assert all(
        row.predicted == (row.doc_id % 4 > 0) for row in results if row.doc_id < 200
    )
    scores = {row.doc_id: row.score for row in results}
    assert (
        scores[200 + EDGE_CASE_TEXTS.index(None)]
        == scores[200 + EDGE_CASE_TEXTS.index("")]
    )


def test_reject_share_sets_fraction_of_documents_rejected(corpus):
    result_df = classify_quality(*corpus, reject_share=0.6)
    assert result_df.selectExpr("avg(predicted)").first()[0] == pytest.approx(
        0.4, abs=0.02
    )


def test_all_documents_pass_with_single_class_labels(spark):
    docs = create_documents_df(spark, [(1, "fine words"), (2, "###")])
    result_df = classify_quality(docs, spark.createDataFrame([(2, 0)], LABELS_SCHEMA))
    assert_rows_equal(result_df.select("strength", "predicted"), [(0.0, 1)] * 2)


def test_predicts_held_out_labels(spark, large_sample_dir):
    labels = read_corpus_table(spark, large_sample_dir, "labels")
    evaluation_df = (
        quality_scores(spark, large_sample_dir).where("held_out").join(labels, "doc_id")
    )
    pass_rates = dict(evaluation_df.groupBy("quality").avg("predicted").collect())
    assert pass_rates[1] > 0.98
    assert pass_rates[0] < 0.1
