"""Test exact deduplication against a dictionary-based reference implementation."""

import hashlib
import sys
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, spark_partition_id

from crestline.llm.corpus import lower_ascii
from crestline.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    lowercase_ascii,
    numbered,
)

LONG_TEXT = "A long text. " * 100_000
TEXTS = numbered(
    [
        *EDGE_CASE_TEXTS * 2,
        *["Hot", "hOT", "hot "] * 60,
        LONG_TEXT,
        LONG_TEXT.lower(),
        f"{LONG_TEXT}!",
    ]
    + [f"one beginning, then {number % 90}" for number in range(150)]
)


@pytest.mark.parametrize(
    ("keep", "pick", "ranges"), [("smallest", min, 1), ("largest", max, 50)]
)
def test_duplicate_groups_are_independent_of_range_boundaries(
    spark, keep, pick, ranges
):
    ids_by_text = defaultdict(list)
    for doc_id, text in TEXTS.items():
        ids_by_text[lowercase_ascii(text)].append(doc_id)
    expected = [
        (
            id_,
            pick(ids),
            len(ids),
            id_ == pick(ids),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in ids_by_text.items()
        for id_ in ids
    ]
    result_df = find_exact_duplicates(
        create_documents_df(spark, TEXTS.items()), keep=keep, ranges=ranges
    )
    assert_rows_equal(result_df, expected)


@pytest.mark.usefixtures("many_partitions")
def test_skewed_duplicate_group_is_spread_across_partitions(spark):
    docs = create_documents_df(spark, ((id_, "the same") for id_ in range(4000)))
    grouped = find_exact_duplicates(docs).groupBy(
        spark_partition_id(), "keep_id", "group_size"
    )
    partition_counts = grouped.count().collect()
    assert {(row.keep_id, row.group_size) for row in partition_counts} == {(0, 4000)}
    assert max(row["count"] for row in partition_counts) < 1200


def test_keeps_one_copy_of_duplicate_rows(spark):
    docs = create_documents_df(spark, [(1, "a"), (1, "a"), (2, "A"), (3, None)])
    result_df = find_exact_duplicates(docs).drop("text_sha256")
    assert_rows_equal(
        result_df,
        [(1, 1, 3, True), (1, 1, 3, False), (2, 1, 3, False), (3, 3, 1, True)],
    )
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows_equal(deduplicated_df.select("doc_id", "text"), [(1, "a"), (3, None)])


def test_lower_ascii_changes_only_ascii_letters(spark):
    cased_chars = (
        chr(code) for code in range(sys.maxunicode) if chr(code).lower() != chr(code)
    )
    texts = [
        f"AZ{character}az" for character in (*map(chr, range(0x250)), *cased_chars)
    ]
    docs = create_documents_df(spark, enumerate(texts)).filter("doc_id IS NOT NULL")
    assert_rows_equal(
        docs.select(lower_ascii(col("text"))),
        [(lowercase_ascii(text),) for text in texts],
    )


def test_rejects_invalid_keep_option(spark):
    with pytest.raises(ValueError, match="smallest"):
        find_exact_duplicates(create_documents_df(spark, []), keep="any")
