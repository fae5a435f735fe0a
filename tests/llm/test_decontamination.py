"""Test decontamination against a brute-force n-gram search."""

import random
import re
from itertools import groupby
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from crestline.llm import decontamination
from crestline.llm.batches import Words
from crestline.llm.decontamination import (
    SEPARATORS,
    WindowIndex,
    drop_contaminated,
    find_contamination,
    remove_contaminated_spans,
)
from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    lowercase_ascii,
    numbered,
    generate_words,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def split_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))


def find_expected_contamination(doc_id, text, items):
    words = split_words(text)
    match_mask, item_ids = [False] * len(words), set()
    for item_id, item in ((item_id, split_words(item)) for item_id, item in items):
        size = min(len(item), 10)
        ngrams = {
            tuple(item[i : i + size]) for i in range(len(item) - size + 1) if item
        }
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in ngrams:
                match_mask[i : i + size] = [True] * size
                item_ids.add(item_id)
    runs = [
        list(run)
        for is_match, run in groupby(range(len(match_mask)), match_mask.__getitem__)
        if is_match
    ]
    spans = [(run[0], run[-1] + 1) for run in runs]
    return doc_id, len(words), spans, sorted(map(str, item_ids - {None}))


@pytest.mark.parametrize("broadcast_bytes", [10**6, 500])
def test_contamination_matches_brute_force_regardless_of_broadcast_size(
    spark, broadcast_bytes
):
    rng = random.Random(4)
    first = generate_words(rng, 30)
    second = generate_words(rng, 10)
    null_id_words = generate_words(rng, 12)
    items = [
        (9, first),
        (10, first[15:] + second),
        (2, second),
        (2, second),
        (None, null_id_words),
    ]
    items = [(item_id, " ".join(item)) for item_id, item in items]
    items += [(3, "Two, words!"), (4, None), (5, "?!"), (6, "øvre"), (7, "again " * 40)]
    texts = [
        first[:9],
        first[9:18],
        first[:10],
        [*first[:12], "x", *first[12:]],
        first + second,
    ]
    texts += [
        null_id_words,
        ["again"] * 25,
        generate_words(rng, 50_000) + second + second,
        ["two"],
        ["words"],
    ]
    texts = [
        *map(" ".join, texts),
        "-_\n".join(first).replace("a", "A"),
        *EDGE_CASE_TEXTS,
    ]
    rows = [*numbered(texts).items(), *[(10**15, "two words")] * 2]

    benchmark = spark.createDataFrame(items, ITEMS_SCHEMA)
    result_df = find_contamination(
        create_documents_df(spark, rows), benchmark, broadcast_bytes=broadcast_bytes
    )
    assert_rows_equal(
        result_df, [find_expected_contamination(*row, items) for row in rows]
    )


def test_hash_collisions_do_not_cause_false_positives():
    with patch.object(
        decontamination, "extend_hashes", lambda _, items: np.zeros_like(items)
    ):
        index = WindowIndex(
            pa.table({"item_id": ["1", "2"], "text": ["a b", "b c"]}), width=10
        )
        matches = index.occurrences(
            Words.split(pa.array(["a c b a", "c a b"]), SEPARATORS)
        )
    assert matches == [[1, 1, 3, 0]]


def test_removes_contaminated_spans_or_documents(spark):
    docs = create_documents_df(
        spark, [(1, "Så: One, TWO! Stays (one two)"), (2, "one and two"), (3, None)]
    )
    benchmark = spark.createDataFrame([(1, "one two")], ITEMS_SCHEMA)
    expected = [(1, "Så: ! Stays ()"), (2, "one and two"), (3, "")]
    assert_rows_equal(remove_contaminated_spans(docs, benchmark), expected)
    filtered_df = drop_contaminated(docs, benchmark)
    assert filtered_df.columns == docs.columns
    assert_rows_equal(filtered_df.select("doc_id"), [(2,), (3,)])


def test_empty_benchmark_produces_no_matches(spark):
    result_df = find_contamination(
        create_documents_df(spark, [(1, "a b")]),
        spark.createDataFrame([], ITEMS_SCHEMA),
    )
    assert_rows_equal(result_df, [(1, 2, [], [])])
