"""Tests for token counts against the unigram models in ``tokenizers`` and ``sentencepiece``."""

import struct
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from crestline.llm.queries import COUNTING_MODEL
from crestline.llm.token_counts import UnigramTokenCounter, count_tokens
from crestline.llm.tokenizing import WordCache, get_tokenizer_path
from tests.compare import assert_rows_equal
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, read_table_records

# Model file bytes: the field tag before each score, and a suffix that sets the type to unigram.
SCORE_FIELD = b"\x15"
UNIGRAM_TRAINER_SPEC = b"\x12\x02\x18\x01"


@pytest.fixture(scope="module")
def model_path():
    return get_tokenizer_path(COUNTING_MODEL)


def test_document_token_counts_match_tokenizers_library(spark, sample_dir, model_path):
    model = SentencePieceProcessor(model_file=model_path)
    pieces = [
        (model.id_to_piece(id_), model.get_score(id_)) for id_ in range(len(model))
    ]
    unigram = Unigram(pieces, unk_id=model.unk_id(), byte_fallback=True)
    texts = [row["text"] for row in read_table_records(sample_dir)[:300]]
    texts += [*EDGE_CASE_TEXTS, "endless" * 20_000, "a" + " " * 70 + "b;\r\n\U000e0041"]
    rows = [*enumerate(texts), (0, texts[0])]
    expected = [
        (
            doc_id,
            len((text or "").encode()),
            len(unigram.tokenize(model.normalize(text or ""))),
        )
        for doc_id, text in rows
    ]
    assert_rows_equal(
        count_tokens(create_documents_df(spark, rows), model_path), expected
    )


def test_document_token_counts_match_sentencepiece_library(
    spark, sample_dir, model_path, tmp_path
):
    # SentencePiece sums scores in float32, so replace the -1e9 score for spaces to keep sums exact.
    original_score, patched_score = (
        SCORE_FIELD + struct.pack("<f", score) for score in (-1e9, -4e4)
    )
    patched_path = tmp_path / "unigram.model"
    patched_path.write_bytes(
        Path(model_path).read_bytes().replace(original_score, patched_score)
        + UNIGRAM_TRAINER_SPEC
    )
    unigram = SentencePieceProcessor(model_file=str(patched_path))
    rows = list(
        enumerate(
            [*(row["text"] for row in read_table_records(sample_dir)), *EDGE_CASE_TEXTS]
        )
    )
    result_df = count_tokens(create_documents_df(spark, rows), str(patched_path)).drop(
        "n_bytes"
    )
    assert_rows_equal(
        result_df, [(doc_id, len(unigram.encode(text or ""))) for doc_id, text in rows]
    )


@settings(max_examples=400, deadline=None)
@given(
    scores=st.dictionaries(
        st.text("abé", min_size=1, max_size=4),
        st.integers(-4, -1).map(float),
        min_size=1,
    ),
    texts=st.lists(st.text("abé漢", max_size=14), min_size=1, max_size=4),
    byte_fallback=st.booleans(),
)
def test_ties_and_unknown_characters_match_reference_tokenizer(
    scores, texts, byte_fallback
):
    byte_tokens = [(f"<0x{byte:02X}>", 0.0) for byte in range(256) if byte_fallback]
    unigram = Unigram([("<unk>", 0.0), *scores.items(), *byte_tokens], 0, byte_fallback)
    counts = UnigramTokenCounter(scores, byte_fallback).count(pa.array(texts))
    assert counts.tolist() == [len(unigram.tokenize(text)) for text in texts]


def test_word_cache_returns_correct_values_after_eviction():
    cache = WordCache(lambda words: [len(word) for word in words], pa.int64(), size=4)
    for length in (*range(12), 40):
        word_lengths = [length + 1, length, 1, length]
        assert (
            cache.answers(pa.array(b"a" * n for n in word_lengths)).to_pylist()
            == word_lengths
        )
