"""Test line deduplication against a reference SimHash and brute-force pairwise comparison."""

import random
import re
from itertools import combinations
from unittest.mock import patch

import duckdb
import pytest
from pyspark.sql.functions import array, lit, xxhash64

from crestline.llm import line_dedup
from crestline.llm.line_dedup import remove_repeated_lines, compute_simhashes
from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    checkpoint_bytes,
    create_documents_df,
    replace_words,
    numbered,
    find_connected_components,
    generate_words,
)


def normalize_line(line):
    return " ".join(re.findall(r"[^\W_]+", line.lower()))


def compute_edit_distances(lines):
    query = "SELECT a, b, levenshtein(a, b) FROM unnest($1) x(a), unnest($1) y(b) WHERE a < b"
    return duckdb.execute(query, [list(lines)]).fetchall()


def compute_reference_buckets(spark, lines):
    """Return each line's four SimHash bucket keys, computed by per-bit majority vote."""
    vocabulary = [(word,) for word in {word for line in lines for word in line.split()}]
    hash_pair = array(*(xxhash64("word", lit(salt)) for salt in (0, 1)))
    hashes = dict(
        spark.createDataFrame(vocabulary, "word string")
        .select("word", hash_pair)
        .collect()
    )

    def compute_bucket(line, block):
        word_hashes = [
            hashes[word][block // 2] >> 8 * (block % 2) for word in set(line.split())
        ]
        bits = (bit for bit in range(64) if bit % 16 < 8)
        majority_bits = (
            bit
            for bit in bits
            if 2 * sum(h >> bit & 1 for h in word_hashes) > len(word_hashes)
        )
        return block << 56 | sum(1 << bit for bit in majority_bits)

    return {line: [compute_bucket(line, block) for block in range(4)] for line in lines}


def deduplicate_brute_force(texts, percent=80):
    lines_by_doc = {
        doc_id: (text or "").split("\n") for doc_id, text in sorted(texts.items())
    }
    first_seen = {}
    for doc_id, doc_lines in lines_by_doc.items():
        for line_no, line in enumerate(doc_lines):
            first_seen.setdefault(normalize_line(line), (doc_id, line_no))
    first_seen.pop("")
    edges = [
        (first_seen[a], first_seen[b])
        for a, b, distance in compute_edit_distances(first_seen)
        if 100 * distance <= (100 - percent) * max(len(a), len(b))
    ]
    roots = set(find_connected_components(first_seen.values(), edges).values())
    for doc_id, doc_lines in lines_by_doc.items():
        retained_lines = [
            line
            for n, line in enumerate(doc_lines)
            if (doc_id, n) in roots or not normalize_line(line)
        ]
        yield doc_id, "\n".join(retained_lines), len(doc_lines), len(doc_lines) - len(
            retained_lines
        )


def generate_ascii_words(rng, count):
    return [
        word.replace("ü", "u").replace("ß", "z") for word in generate_words(rng, count)
    ]


def test_packed_counters_match_reference_simhash(spark):
    rng = random.Random(5)
    lines = [
        " ".join(generate_words(rng, size)) for size in (1, 2, 3, 10, 11, 300, 15_000)
    ]
    rows = [(doc_id, 0, line) for doc_id, line in enumerate(lines)]
    result_df = compute_simhashes(
        spark.createDataFrame(rows, "doc_id int, line_no int, line string"), blocks=4
    )
    assert_rows_equal(
        result_df.select("buckets"),
        [(buckets,) for buckets in compute_reference_buckets(spark, lines).values()],
    )


@pytest.mark.usefixtures("many_partitions")
def test_deduplicated_lines_match_brute_force(spark):
    rng = random.Random(6)
    lines = [generate_ascii_words(rng, rng.randint(1, 30)) for _ in range(40)]
    for original in (generate_ascii_words(rng, size) for size in (12, 40, 80)):
        lines += [
            [*original, *generate_ascii_words(rng, rng.randint(0, 3))]
            for _ in range(20)
        ]
    # Permutations of the same words share a bucket but form clusters that no leader connects.
    words = generate_ascii_words(rng, 30)
    for permutation in (rng.sample(words, len(words)) for _ in range(6)):
        lines += [
            permutation,
            [*permutation, permutation[0]],
            [*permutation, permutation[1]],
        ]
    lines = [*map(" ".join, lines), *["Sign in", "SIGN-IN!", "", "---"] * 15]
    rng.shuffle(lines)
    texts = numbered(
        [*("\n".join(lines[i : i + 5]) for i in range(0, len(lines), 5)), None, ""]
    )

    expected = list(deduplicate_brute_force(texts))
    assert sum(row[3] for row in expected) > 70
    assert_rows_equal(
        remove_repeated_lines(create_documents_df(spark, texts.items())), expected
    )


@pytest.mark.parametrize("percent", [80, 65])
def test_near_duplicate_removal_depends_only_on_edit_similarity(spark, percent):
    # The lines and typos are synthetic test data.
    rng, lines = random.Random(10), []
    for size in range(5, 41):
        originals = [" ".join(generate_ascii_words(rng, size)) for _ in range(5)]
        replace_base, prefix_base, insert_base, *typo_bases = originals
        lines += [
            *originals,
            " ".join(["2021", *replace_base.split()[1:]]),
            f"{insert_base[:7]}x{insert_base[7:]}",
        ]
        lines.append(
            "x" * (len(prefix_base) * (100 - percent) // percent) + prefix_base
        )
        for extra_edits, line in enumerate(typo_bases):
            num_typos = len(line) * (100 - percent) // 100 + extra_edits
            positions = {n * len(line) // num_typos for n in range(num_typos)}
            lines.append(
                "".join("x" if i in positions else char for i, char in enumerate(line))
            )
    texts = numbered([*lines, ""])

    expected = list(deduplicate_brute_force(texts, percent))
    assert 135 < sum(row[3] for row in expected) < 150
    result_df = remove_repeated_lines(
        create_documents_df(spark, texts.items()), min_similarity=percent / 100
    )
    assert_rows_equal(result_df, expected)


def test_multi_pass_tile_join_frees_checkpoints_and_finds_all_duplicates(
    spark, monkeypatch
):
    monkeypatch.setattr(line_dedup, "_BALLS_PER_TILE", 60)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    # Each synthetic line is a single word, so a typo changes all of its SimHash buckets.
    rng = random.Random(12)
    originals = [
        "".join(rng.choices("abcdefghijklmnopqrstuvw", k=1000)) for _ in range(90)
    ]
    lines = [*originals, *(f"{line[:500]}x{line[501:]}" for line in originals[:30])]
    with checkpoint_bytes(spark) as checkpoint_sizes:
        result_df = remove_repeated_lines(create_documents_df(spark, enumerate(lines)))
    assert_rows_equal(
        result_df.filter("n_removed = 0").select("doc_id"),
        [(doc_id,) for doc_id in range(90)],
    )
    assert checkpoint_sizes[-1] < sum(map(len, lines)) / 2


def test_cluster_is_compared_as_one_ball_and_matches_via_boundary_member(spark):
    words = generate_ascii_words(random.Random(11), 40)
    cluster = [" ".join([*words, *words[i : i + 2]]) for i in range(40, -1, -1)]
    external_line = cluster[-1] + "x" * (len(cluster[-1]) // 4)
    with patch.object(
        line_dedup, "_near_balls", wraps=line_dedup._near_balls
    ) as near_balls_spy:
        result_df = remove_repeated_lines(
            create_documents_df(spark, enumerate([*cluster, external_line]))
        )
    assert near_balls_spy.call_args.args[0].count() == 2
    assert_rows_equal(result_df.filter("n_removed = 0").select("doc_id"), [(0,)])


def test_large_ball_connects_to_longer_and_shorter_lines_via_centre(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "_MOST_PROBES", 8)
    rng = random.Random(13)
    words = generate_ascii_words(rng, 40)
    cluster = [" ".join([*words, *suffix]) for suffix in (*zip(words), (), words[:2])]
    shortest, longest = cluster[-2:]
    external_lines = [
        shortest[len(shortest) // 5 - 1 :],
        "x" * (len(longest) // 4) + longest,
    ]
    lines = [*cluster, *external_lines, " ".join(generate_ascii_words(rng, 40))]
    with patch.object(
        line_dedup, "component_roots", wraps=line_dedup.component_roots
    ) as roots_spy:
        result_df = remove_repeated_lines(create_documents_df(spark, enumerate(lines)))
    assert roots_spy.call_args.args[0].distinct().count() == len(external_lines)
    assert_rows_equal(
        result_df.filter("n_removed = 0").select("doc_id"), [(0,), (len(lines) - 1,)]
    )


def test_unrelated_lines_of_similar_length_avoid_pairwise_comparison(
    spark, monkeypatch
):
    rng = random.Random(14)
    lines = [" ".join(generate_ascii_words(rng, 60)) for _ in range(200)]
    pair_counts = []
    original_compute_once = line_dedup.compute_once

    def record_pair_count(pairs, **columns):
        pair_counts.append(pairs.count())
        return original_compute_once(pairs, **columns)

    monkeypatch.setattr(line_dedup, "compute_once", record_pair_count)
    result_df = remove_repeated_lines(create_documents_df(spark, enumerate(lines)))
    assert_rows_equal(
        result_df, [(doc_id, line, 1, 0) for doc_id, line in enumerate(lines)]
    )
    assert sum(pair_counts) < len(lines)


@pytest.mark.parametrize("percent", [80, 90])
def test_finds_duplicates_at_max_edit_distance_in_any_tile(spark, monkeypatch, percent):
    monkeypatch.setattr(line_dedup, "_BALLS_PER_TILE", 400)
    monkeypatch.setattr(line_dedup, "_VISITOR_CHARACTERS", 128)
    # The lines and typos are synthetic. Each line is one word, so SimHash buckets find no matches.
    rng = random.Random(15)
    originals = []
    near_duplicates = []
    step = 100 // (100 - percent)
    for size in (10, 20, 70, 520, 1500, 7160, 7170):
        max_edits, shift = size // step, size // step // 2
        base_lines = [
            "".join(rng.choices("abcdefghijklmnopжяλ漢", k=size)) for _ in range(6)
        ]
        originals += base_lines
        near_duplicates += [base_lines[0][max_edits:], base_lines[1][:-max_edits]]
        near_duplicates += [
            "x" * shift + base_lines[2][: size - shift],
            base_lines[3][shift:] + "x" * shift,
        ]
        for line, typo in zip(base_lines[4:], ("x", ""), strict=True):
            near_duplicates.append(
                "".join(char if i % step else typo for i, char in enumerate(line))
            )
    docs = create_documents_df(spark, enumerate([*originals, *near_duplicates]))
    result_df = remove_repeated_lines(docs, min_similarity=percent / 100)
    assert_rows_equal(
        result_df.filter("n_removed = 0").select("doc_id", "text"),
        list(enumerate(originals)),
    )


def test_chains_in_one_bucket_connect_transitively_through_non_leaders(spark):
    rng = random.Random(8)
    words, lines = generate_ascii_words(rng, 6), []
    for _ in range(4):
        suffix = rng.choices(words, k=30)
        for _ in range(25):
            for i in rng.sample(range(len(suffix)), 6):
                suffix[i] = rng.choice(words)
            lines.append(" ".join([*words, *suffix]))
    rng.shuffle(lines)
    texts = numbered([*lines, ""])

    expected = list(deduplicate_brute_force(texts))
    assert 70 < sum(row[3] for row in expected) < 99
    assert_rows_equal(
        remove_repeated_lines(create_documents_df(spark, texts.items())), expected
    )


def test_large_clusters_in_one_bucket_need_few_comparisons_per_line(spark, monkeypatch):
    rng = random.Random(9)
    words = sorted(set(generate_ascii_words(rng, 40)))
    permutations = [rng.sample(words, len(words)) for _ in range(4)]
    suffixes = rng.sample(list(combinations(words, 2)), 300)
    lines = [
        " ".join([*permutation, *suffix])
        for permutation in permutations
        for suffix in suffixes
    ]

    pair_counts = []
    original_within = line_dedup._within

    def record_pair_count(pairs, *args):
        pair_counts.append(pairs.select("node", "other").distinct().count())
        return original_within(pairs, *args)

    monkeypatch.setattr(line_dedup, "_within", record_pair_count)
    result_df = remove_repeated_lines(
        create_documents_df(spark, list(enumerate(lines)))
    )
    assert_rows_equal(
        result_df.filter("n_removed = 0").select("doc_id"),
        [(0,), (300,), (600,), (900,)],
    )
    assert sum(pair_counts) < 25 * len(lines)


def test_handles_edge_cases_long_lines_and_duplicate_rows(spark):
    rng = random.Random(7)
    long_line_words = generate_words(rng, 40_000)
    rows = [
        (1, " ".join(long_line_words)),
        (2, " ".join(replace_words(rng, long_line_words, 2))),
    ]
    rows += [*[(3, "Øvre Ås\r\n\nøvre  ås\n😷\n漢字")] * 2, (4, "漢字!\n😷\n\x00")]
    result_df = remove_repeated_lines(create_documents_df(spark, rows))
    duplicate_row = (3, "Øvre Ås\r\n\n😷\n漢字", 5, 1)
    assert_rows_equal(
        result_df,
        [
            (*rows[0], 1, 0),
            (2, "", 1, 1),
            duplicate_row,
            duplicate_row,
            (4, "😷\n\x00", 3, 1),
        ],
    )
