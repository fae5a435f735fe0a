"""Test cross-parsing against a naive parser and language predictions on held-out documents."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from crestline.llm.batches import flatten_bytes
from crestline.llm.language_id import (
    LANE_BYTES,
    CrossParser,
    count_phrases,
    identify_languages,
    filter_by_language,
    sample_languages,
)
from crestline.llm.queries import document_languages, read_corpus_table
from tests.compare import assert_rows_equal
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df

LABELLED_TEXTS = [
    (1, "en", "The weather was fine, and the children played in the garden."),
    (2, "de", "Das Wetter war schön, und die Kinder spielten im Garten."),
    (3, "el", "Ο καιρός ήταν καλός και τα παιδιά έπαιζαν στον κήπο."),
    (4, None, "Text without a label."),
    (5, "xx", "12345"),
    (6, "yy", None),
]


@pytest.fixture(scope="module")
def samples(spark):
    labelled_df = spark.createDataFrame(
        LABELLED_TEXTS * 2, "doc_id int, lang string, text string"
    )
    return sample_languages(labelled_df)


def count_phrases_naively(text, sample):
    count = 0
    for chunk in (
        text[start : start + LANE_BYTES] for start in range(0, len(text), LANE_BYTES)
    ):
        while chunk:
            match_length = max(
                size for size in range(len(sample) + 1) if chunk[:size] in sample
            )
            chunk, count = chunk[max(match_length, 1) :], count + 1
    return count


@settings(max_examples=200, deadline=None)
@given(
    sample=st.text("abc", max_size=40).map(str.encode),
    texts=st.lists(
        st.text("abcd", max_size=30).map(str.encode), min_size=1, max_size=5
    ),
    copies=st.sampled_from([1, 50]),
)
def test_automaton_phrase_counts_match_naive_parser(sample, texts, copies):
    texts = [text * copies for text in texts]
    phrase_counts = count_phrases(
        *flatten_bytes(pa.array(texts)), [CrossParser(sample)]
    )
    assert phrase_counts[:, 0].tolist() == [
        count_phrases_naively(text, sample) for text in texts
    ]


def test_sampling_skips_texts_without_labels_or_letters(samples):
    assert list(samples) == ["de", "el", "en"]


def test_prediction_uses_full_text(spark, samples):
    mixed_text = "the children played " * 100 + "die Kinder spielten " * 50_000
    rows = [(1, "THE GARDEN"), (1, "THE GARDEN"), (2, mixed_text), (3, "ΤΑ ΠΑΙΔΙΆ")]
    result_df = identify_languages(create_documents_df(spark, rows), samples).select(
        "doc_id", "lang_pred"
    )
    assert_rows_equal(result_df, [(1, "en"), (1, "en"), (2, "de"), (3, "el")])


def test_texts_without_letters_are_undetermined_and_rejected(spark, samples):
    docs = create_documents_df(
        spark, enumerate([*EDGE_CASE_TEXTS, "the weather was fine"])
    )
    for row in (
        identify_languages(docs, samples)
        .filter(col("doc_id") < len(EDGE_CASE_TEXTS))
        .collect()
    ):
        has_letter = any(map(str.isalpha, EDGE_CASE_TEXTS[row.doc_id] or ""))
        assert (
            row.lang_pred in samples
            if has_letter
            else (row.lang_pred, row.score) == ("und", 0)
        )
        assert 0 <= row.score <= 1
    filtered_df = filter_by_language(docs, samples, min_score=0.999, languages=["en"])
    assert filtered_df.columns == docs.columns
    assert_rows_equal(filtered_df.select("text"), [("the weather was fine",)])


@pytest.mark.parametrize(
    ("model", "verdict"), [({"b": b"x", "a": b"x"}, ("a", 0.5)), ({}, ("und", 0))]
)
def test_handles_tied_scores_and_empty_model(spark, model, verdict):
    result_df = identify_languages(create_documents_df(spark, [(1, "xy")]), model)
    assert_rows_equal(result_df.select("lang_pred", "score"), [verdict])


def test_sample_size_is_bounded(spark, sample_dir):
    samples = sample_languages(read_corpus_table(spark, sample_dir), sample_bytes=2048)
    assert len(samples) == 4
    assert all(1000 < len(sample) < 2100 for sample in samples.values())


def test_sample_covers_start_middle_and_end_of_texts(spark):
    # Synthetic texts that use a different alphabet for the start, middle and end.
    rng = random.Random(1)
    sections = {"abc": 256, "klm": 256, "xyz": 260}
    texts = (
        "".join(
            letter
            for alphabet, size in sections.items()
            for letter in rng.choices(alphabet, k=size)
        )
        for _ in range(400)
    )
    rows = [(doc_id, "xx", text) for doc_id, text in enumerate(texts)]
    labelled_df = spark.createDataFrame(rows, "doc_id int, lang string, text string")
    sample = sample_languages(labelled_df)["xx"]
    assert len(sample) >= 64 * 1024
    assert all(
        sum(map(sample.count, alphabet.encode())) > len(sample) / 6
        for alphabet in sections
    )
    assert sample_languages(labelled_df.repartition(5))["xx"] == sample


def test_accuracy_on_held_out_documents(spark, large_sample_dir):
    predictions_df = document_languages(spark, large_sample_dir).filter("held_out")
    evaluation_df = predictions_df.join(
        read_corpus_table(spark, large_sample_dir), "doc_id"
    )
    count, accuracy = evaluation_df.selectExpr(
        "count(*)", "avg(int(lang = lang_pred))"
    ).first()
    assert count > 2000
    assert accuracy > 0.99
