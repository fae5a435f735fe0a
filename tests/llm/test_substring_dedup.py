"""Tests for substring deduplication against a brute-force reference that counts every window."""

import os
import random
import re
from collections import Counter
from itertools import pairwise
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crestline.llm import bwt, substring_dedup
from crestline.llm.queries import read_corpus_table
from crestline.llm.substring_dedup import remove_repeated_passages
from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    replace_words,
    numbered,
    read_table_records,
    generate_words,
)


def compute_expected_result(rows, length):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]

    def hash_windows(text):
        return [
            hash(text[offset : offset + length])
            for offset in range(len(text) - length + 1)
        ]

    counts = Counter(
        window_hash for _, text in texts for window_hash in hash_windows(text)
    )
    expected = []
    for doc_id, text in texts:
        removal_mask = bytearray(len(text))
        for offset, window_hash in enumerate(hash_windows(text)):
            if counts[window_hash] > 1:
                removal_mask[offset : offset + length] = b"\1" * length
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        retained_bytes = bytes(
            byte
            for byte, is_removed in zip(text, removal_mask, strict=True)
            if not is_removed
        )
        expected.append((doc_id, len(text), spans, retained_bytes))
    return expected


def make_repetitive_corpus(length):
    rng = random.Random(length)

    def generate_text(size):
        return "".join(rng.choices("abcdefgh", k=size))

    passage = generate_text(3 * length)
    base_words = generate_words(rng, length)
    long_text = generate_text(150_000)
    texts = [
        " ".join(replace_words(rng, base_words, edits)) for edits in (0, 0, 1, 2, 5)
    ]
    texts += [
        f"<{size}{passage[:size]}>{generate_text(30)}"
        for size in (length - 1, length, length + 1)
    ]
    texts += [
        passage,
        passage[length:][: length // 2],
        passage[length + length // 2 :][:length],
    ]
    texts += [
        "z" * length,
        "y" * (length + 1),
        "äö" * 3 * length,
        "x" * 5000,
        generate_text(length) * 2,
    ]
    texts += [long_text, long_text[32_700:33_400] + "😷" + long_text[65_400:66_000]]
    rows = list(numbered([*texts, *EDGE_CASE_TEXTS]).items())
    return [*rows, *[(10**15, generate_text(length + 5))] * 2]


@pytest.mark.parametrize("length", [400, 11])
def test_removes_only_bytes_in_repeated_windows(spark, length):
    rows = make_repetitive_corpus(length)
    result_df = remove_repeated_passages(
        create_documents_df(spark, rows), min_bytes=length
    )
    assert_rows_equal(result_df, compute_expected_result(rows, length))


def test_matches_reference_on_sample_corpus(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_table_records(sample_dir)]
    result_df = remove_repeated_passages(read_corpus_table(spark, sample_dir))
    assert_rows_equal(result_df, compute_expected_result(rows, 400))


def test_passage_in_many_contexts_is_repartitioned_with_wider_anchors(spark):
    rng = random.Random(3)
    passage = "".join(rng.choices("abcdefgh", k=36))
    texts = [
        passage.join("".join(rng.choices("01", k=9)) for _ in "ab") for _ in range(120)
    ]
    rows = list(enumerate(texts))
    original_search = substring_dedup._search
    with patch.object(substring_dedup, "_search", wraps=original_search) as search_spy:
        result_df = remove_repeated_passages(
            create_documents_df(spark, rows), min_bytes=44, block_bytes=400
        )
    assert search_spy.call_count > 1
    assert_rows_equal(result_df, compute_expected_result(rows, 44))


@settings(max_examples=300, deadline=None)
@given(
    text=st.one_of(
        st.binary(min_size=1), st.text("ab\0", min_size=1, max_size=90).map(str.encode)
    ),
    copies=st.integers(1, 3),
    limit=st.integers(1, 70),
)
def test_suffix_and_lcp_arrays_match_reference_up_to_limit(text, copies, limit):
    text *= copies
    data = np.frombuffer(text, np.uint8)
    suffix_array = bwt.build_suffix_array(data, limit)
    prefixes = [text[offset : offset + limit] for offset in suffix_array]
    assert prefixes == sorted(
        text[offset : offset + limit] for offset in range(len(text) + 1)
    )
    expected = [0, *(len(os.path.commonprefix(pair)) for pair in pairwise(prefixes))]
    assert bwt.build_lcp_array(data, suffix_array, limit).tolist() == expected
