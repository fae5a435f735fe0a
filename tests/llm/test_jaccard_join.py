"""Test the metric-space Jaccard join against brute-force pairwise comparison."""

import random
import re
import tracemalloc
from collections import Counter
from fractions import Fraction
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crestline.llm import jaccard_join, voronoi
from crestline.llm.jaccard_join import drop_near_duplicates, find_near_duplicates
from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    checkpoint_bytes,
    create_documents_df,
    replace_words,
    lowercase_ascii,
    numbered,
    find_connected_components,
    generate_words,
)


def build_shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercase_ascii(text))
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width, 0) + 1)
        if words
    }


def find_similar_pairs(sets, threshold):
    return [
        (a, b)
        for a, b in combinations(sets, 2)
        if sets[a] and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    ]


def cluster_brute_force(texts, width=5, threshold=Fraction(4, 5)):
    shingle_sets = {
        doc_id: build_shingles(text, width) for doc_id, text in texts.items()
    }
    roots = find_connected_components(
        shingle_sets, find_similar_pairs(shingle_sets, threshold)
    )
    return [(doc_id, len(shingle_sets[doc_id]), roots[doc_id]) for doc_id in texts]


def make_near_duplicate_corpus(seed):
    """Generate a corpus with groups of texts above and below the similarity threshold.

    Also includes a chain of overlapping texts, boilerplate, exact duplicates and edge cases.
    """
    rng = random.Random(seed)
    boilerplate = generate_words(rng, 40)
    chain_words = generate_words(rng, 200)
    long_doc = generate_words(rng, 30_000)
    texts = [chain_words[start : start + 60] for start in range(0, 140, 5)]
    texts += [
        long_doc,
        replace_words(rng, long_doc, 300),
        *[generate_words(rng, 30)] * 20,
    ]
    for original in (generate_words(rng, size) for size in (8, 30, 60, 100)):
        texts += [replace_words(rng, original, rng.randint(1, 3)) for _ in range(25)]
    texts += [boilerplate + generate_words(rng, rng.randint(2, 30)) for _ in range(40)]
    return numbered([*map(" ".join, texts), *EDGE_CASE_TEXTS * 2])


@pytest.mark.parametrize(("width", "threshold"), [(5, "0.8"), (2, "0.55"), (3, "1")])
def test_clusters_match_brute_force(spark, width, threshold):
    texts = make_near_duplicate_corpus(width)
    docs = create_documents_df(spark, texts.items())
    result_df = find_near_duplicates(
        docs, shingle_words=width, threshold=float(threshold)
    )
    assert_rows_equal(result_df, cluster_brute_force(texts, width, Fraction(threshold)))


def test_splitting_oversized_regions_preserves_clusters(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "_LINKS_PER_TASK", 50)
    texts = make_near_duplicate_corpus(seed=7)
    with patch.object(jaccard_join, "_cut", wraps=jaccard_join._cut) as cut_spy:
        result_df = find_near_duplicates(
            create_documents_df(spark, texts.items()), shingles_per_task=400
        )
    assert cut_spy.call_count > 1
    assert_rows_equal(result_df, cluster_brute_force(texts))


@pytest.mark.parametrize("capacity", [jaccard_join.SHINGLES_PER_TASK, 1500])
def test_edge_counts_match_brute_force(spark, capacity):
    texts = make_near_duplicate_corpus(seed=8)
    shingle_sets = {doc_id: build_shingles(text, 5) for doc_id, text in texts.items()}
    degrees = Counter(
        node
        for edge in find_similar_pairs(shingle_sets, Fraction(4, 5))
        for node in edge
    )
    docs = create_documents_df(spark, [*texts.items(), *list(texts.items())[::7]])
    result_df = find_near_duplicates(docs, shingles_per_task=capacity, count_links=True)
    assert_rows_equal(
        result_df, [(*row, degrees[row[0]]) for row in cluster_brute_force(texts)]
    )


def test_multi_pass_join_preserves_clusters(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "_LEAST_BYTES_PER_PASS", 1)
    texts = make_near_duplicate_corpus(seed=9)
    with patch.object(
        jaccard_join, "_first_regions", wraps=jaccard_join._first_regions
    ) as regions_spy:
        result_df = find_near_duplicates(
            create_documents_df(spark, [*texts.items(), *list(texts.items())[::7]])
        )
    assert regions_spy.call_count > 1
    assert_rows_equal(result_df, cluster_brute_force(texts))


def test_incidental_shingle_overlap_does_not_inflate_checkpoints_or_merge_regions(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "_LEAST_BYTES_PER_PASS", 1, raising=False)
    # With a vocabulary this small, half of each text's bigrams also occur in another text.
    rng = random.Random(10)
    vocabulary = generate_words(rng, 380)
    texts = [rng.choices(vocabulary, k=500) for _ in range(200)]
    texts = numbered(
        map(" ".join, [*texts, *(replace_words(rng, text, 5) for text in texts[:10])])
    )
    region_sizes = []
    original_large_regions = jaccard_join._large_regions

    def record_region_sizes(members, capacity):
        region_sizes.extend(
            size for _, size in members.groupBy("region").count().collect()
        )
        return original_large_regions(members, capacity)

    monkeypatch.setattr(jaccard_join, "_large_regions", record_region_sizes)
    with checkpoint_bytes(spark) as checkpoint_sizes:
        result_df = find_near_duplicates(
            create_documents_df(spark, texts.items()), shingle_words=2
        )
    assert_rows_equal(result_df, cluster_brute_force(texts, width=2))
    assert region_sizes == [2] * 10
    assert max(checkpoint_sizes) < sum(map(len, texts.values()))


def test_exact_duplicates_are_collapsed_before_ranking_and_joining(spark):
    rng = random.Random(11)
    text = generate_words(rng, 200)
    unrelated = generate_words(rng, 200)
    texts = dict(
        enumerate(map(" ".join, [text, replace_words(rng, text, 1), unrelated] * 10))
    )
    with patch.object(
        jaccard_join, "_prefix_ties", wraps=jaccard_join._prefix_ties
    ) as prefix_spy:
        result_df = find_near_duplicates(create_documents_df(spark, texts.items()))
    assert_rows_equal(result_df, cluster_brute_force(texts))
    assert {row.doc_id for row in prefix_spy.call_args.args[0].collect()} <= {0, 1, 2}


def test_shingles_in_same_documents_share_one_representative(spark):
    rows = [(0, [*range(100), 200]), (1, [*range(100), 201]), (2, [*range(90, 110)])]
    shingles_df = spark.createDataFrame(rows, "row bigint, shingles array<bigint>")
    shared_df = jaccard_join._find_shared_shingles(shingles_df, (0.0, 1.0))
    assert shared_df.count() == 2
    assert_rows_equal(
        shared_df.select("shingle", "owners", "count"), [(0, 2, 90), (90, 3, 10)]
    )


def test_blank_texts_are_singletons_and_shared_doc_id_merges_clusters(spark):
    rows = [(1, "a b"), (2, "a b"), (3, "a b"), (3, "c d e f g h"), (4, "c d e f g h")]
    rows += [(5, "c d e f g h"), (6, "x"), (6, "x"), (7, "x"), (7, "x"), (8, "x")]
    rows += [
        (9, None),
        (10, None),
        (11, ""),
        (12, " "),
        (13, " "),
        (14, None),
        (14, None),
    ]
    expected = [(1, 1, 1), (2, 1, 1), (3, 1, 1), (3, 2, 1), (4, 2, 1), (5, 2, 1)]
    expected += [
        (6, 1, 6),
        (7, 1, 6),
        (8, 1, 6),
        *((doc_id, 0, doc_id) for doc_id in range(9, 15)),
    ]
    assert_rows_equal(find_near_duplicates(create_documents_df(spark, rows)), expected)


def test_splitting_oversized_regions_in_batches_preserves_clusters(spark):
    rows = [(f"r{i // 10}", False, i, False, [*range(9), -1 - i]) for i in range(20)]
    members = spark.createDataFrame(rows, jaccard_join._MEMBERS).coalesce(1)
    with patch.object(jaccard_join, "_cut", wraps=jaccard_join._cut) as cut_spy:
        edges_df = jaccard_join._join_regions(
            members, Fraction(4, 5), capacity=60, per_cut=1
        )
    assert cut_spy.call_count == 2
    assert find_connected_components(range(20), edges_df.collect()) == {
        i: i - i % 10 for i in range(20)
    }


def test_threshold_is_inclusive_and_duplicate_rows_are_collapsed(spark):
    text = generate_words(random.Random(1), 14)
    rows = [(1, text), (3, text[3:]), *[(2, text[:12]), (4, ["alone"])] * 2]
    docs = create_documents_df(
        spark, ((doc_id, " ".join(words)) for doc_id, words in rows)
    )
    assert_rows_equal(
        find_near_duplicates(docs), [(1, 10, 1), (2, 8, 1), (3, 7, 3), (4, 1, 4)]
    )


def test_keeps_smallest_id_per_cluster_and_preserves_columns(spark):
    docs = create_documents_df(spark, [(2, "A b"), (1, "a  B"), (3, None), (4, None)])
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows_equal(deduplicated_df.select("doc_id"), [(1,), (3,), (4,)])


def shingle_texts(texts, width):
    batch = pa.record_batch({"text": [(text or "").encode() for text in texts]})
    return jaccard_join._shingle_batch(batch, width, (0, 1))


@pytest.mark.parametrize("width", [1, 2, 5])
def test_shingles_are_independent_of_other_texts_in_batch(width):
    texts = [*EDGE_CASE_TEXTS, "a b c d e f a b c d e", "a b c d", "", "e f g h i"]
    batched = shingle_texts(texts, width)
    unbatched = [shingle_texts([text], width)["shingles"][0].as_py() for text in texts]
    assert batched["shingles"].to_pylist() == unbatched
    assert batched["n_shingles"].tolist() == [
        len(build_shingles(text, width)) for text in texts
    ]


def test_shingling_peak_memory_is_under_72_bytes_per_word():
    texts = ["a b c d e f g h i j " * 100] * 100
    shingle_texts(texts, 5)
    tracemalloc.start()
    try:
        shingle_texts(texts, 5)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 9 * 8 * sum(len(text.split()) for text in texts)


def run_local_join(sets, threshold):
    region = voronoi.Region(
        np.arange(len(sets)), np.zeros(len(sets), bool), connected=False
    )
    return voronoi.join_region(pa.array(map(sorted, sets)), region, threshold).tolist()


@settings(max_examples=300, deadline=None)
@given(
    sets=st.lists(st.sets(st.integers(0, 11), min_size=1), min_size=2, max_size=60),
    tenths=st.integers(3, 10),
    pivots=st.integers(1, 4),
)
def test_recursive_join_returns_valid_edges_spanning_every_component(
    sets, tenths, pivots
):
    threshold = Fraction(tenths, 10)
    nodes = range(len(sets))
    with patch.object(voronoi, "PIVOTS", pivots):
        edges = run_local_join(sets, threshold)
    expected = find_similar_pairs(dict(enumerate(sets)), threshold)
    assert {tuple(sorted(edge)) for edge in edges} <= set(expected)
    assert find_connected_components(nodes, edges) == find_connected_components(
        nodes, expected
    )


def test_large_clusters_need_few_distance_computations_per_document():
    base_sets = [range(1000 * cluster, 1000 * cluster + 50) for cluster in range(5)]
    sets = [{*base_set, -1 - i} for base_set in base_sets for i in range(600)]
    with patch.object(voronoi, "_overlaps", wraps=voronoi._overlaps) as overlaps_spy:
        edges = run_local_join(sets, Fraction(4, 5))
    assert len(set(find_connected_components(range(len(sets)), edges).values())) == len(
        base_sets
    )
    assert sum(
        len(call.args[0]) * call.args[1] for call in overlaps_spy.mock_calls
    ) < 40 * len(sets)
