"""Test the generic operators against plain Python, with rows spread over many partitions."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, lpad, spark_partition_id, when

from crestline.operators.clustering import with_cluster
from crestline.operators.components import component_roots
from crestline.operators.ordering import with_global_row_number, with_previous_row
from crestline.operators.peaks import (
    latest_per_key,
    peak_per_group,
    positive_peak_per_group,
    top_per_group,
)
from crestline.operators.regression import fit_linear
from crestline.operators.revisions import find_revisions, with_line_range
from crestline.operators.series import pair_adjacent_snapshots, compute_period_increases
from crestline.operators.skew import broadcast_if_small, with_group_total
from tests.compare import assert_rows_equal, get_physical_plan

pytestmark = pytest.mark.usefixtures("many_partitions")

SCORES_SCHEMA = "key string, label string, score bigint"


def test_peak_breaks_ties_by_smallest_label(spark):
    rows = [("tie", "😷", 3), ("tie", "～", 3), ("tie", "a", 2), ("void", "a", None)]
    rows += [
        (None, "b", -(2**63)),
        (None, "a", None),
        ("wide", "a", -1),
        ("wide", "b", 2**63 - 1),
    ]
    peaks_df = peak_per_group(
        spark.createDataFrame(rows, SCORES_SCHEMA), ["key"], "label", "score"
    )
    expected = [("tie", "～", 3), ("void", None, None), rows[4], rows[7]]
    assert_rows_equal(peaks_df, expected)


def test_positive_peak_returns_default_for_groups_without_positive_scores(spark):
    df = spark.createDataFrame(
        [("x", "a", -4), ("y", "a", 0), ("z", "a", 1)], SCORES_SCHEMA
    )
    peaks_df = positive_peak_per_group(df, ["key"], "label", "score", no_peak="")
    assert_rows_equal(peaks_df, [("x", "", 0), ("y", "", 0), ("z", "a", 1)])


def test_top_per_group_assigns_unique_ranks(spark):
    rows = [("x", "c", 2), ("x", "b", 2), ("x", "a", 1), ("y", "a", 0)]
    top_df = top_per_group(
        spark.createDataFrame(rows, SCORES_SCHEMA), ["key"], "label", "score", 2
    )
    assert_rows_equal(top_df, [("x", "b", 2, 1), ("x", "c", 2, 2), ("y", "a", 0, 1)])


def test_latest_per_key_preserves_null_values(spark):
    df = spark.createDataFrame([("x", "old", 1), ("x", None, 2)], SCORES_SCHEMA)
    assert_rows_equal(
        latest_per_key(df, ["key"], ["label"], order="score"), [("x", None)]
    )


def test_adjacent_snapshots_pass_through_unpaired_values(spark):
    df = spark.createDataFrame([(1, 10), (1, 7), (2, 4), (4, 9)], "month int, dead int")
    changes_df = pair_adjacent_snapshots(df, [], "month", col("month") + 1, "dead")
    expected = [(1, 10, None, None, 10), (2, 4, 10, -6, 6), (3, None, 4, None, 4)]
    assert_rows_equal(
        changes_df, [*expected, (4, 9, None, None, 9), (5, None, 9, None, 9)]
    )


def test_period_increases_equal_sum_of_daily_deltas(spark):
    rng = random.Random(3)
    first_day = date(2020, 12, 1)
    rows = [
        (
            line_id,
            rng.choice("abc"),
            first_day + timedelta(rng.randrange(70)),
            rng.randrange(99),
        )
        for line_id in [-(2**63), *range(-150, 150), 2**63 - 1]
    ]
    increases, previous = Counter(), {}
    for (key, day), cases in sorted(
        {(key, day): cases for _, key, day, cases in rows}.items()
    ):
        increases[key, day.replace(day=1)] += cases - previous.get(key, cases)
        previous[key] = cases
    reports_df = spark.createDataFrame(
        rows, "line_id bigint, key string, day date, cases bigint"
    )
    result_df = compute_period_increases(reports_df, ["key"], "month", "cases", "gain")
    assert_rows_equal(
        result_df, [(*key, increase) for key, increase in increases.items()]
    )


@pytest.mark.parametrize("size", [0, 1, 3, 2000])
def test_row_numbers_and_previous_rows_follow_global_order(spark, size):
    rng = random.Random(size)
    values = sorted(
        (rng.choice(["hot", f"k{rng.randrange(99)}"]), i) for i in range(size)
    )
    df = spark.createDataFrame(rng.sample(values, size), "key string, at int")

    numbered_df = with_global_row_number(df, ["key", "at"], "position")
    assert numbered_df.collect() == [
        (*value, i) for i, value in enumerate(values, start=1)
    ]
    expected = [
        (*value, previous)
        for value, previous in zip(values, [None, *values], strict=False)
    ]
    assert_rows_equal(with_previous_row(df, ["key", "at"], "before"), expected)


def test_group_totals_keep_skewed_key_spread_across_partitions(spark):
    key = when(col("id") < 6000, -1).otherwise(col("id") % 1000)
    skewed_df = spark.range(9000).withColumn("key", key)
    totals_df = with_group_total(skewed_df, ["key"], F.sum, lit(1), "n")
    rows = totals_df.withColumn("task", spark_partition_id()).collect()
    assert Counter(row.n for row in rows) == {6000: 6000, 3: 3000}
    assert max(Counter(row.task for row in rows).values()) < 1800


@pytest.mark.parametrize(("limit", "is_broadcast"), [(2000, True), (1000, False)])
def test_broadcasts_only_within_size_limit(spark, limit, is_broadcast):
    names_df = spark.range(10).select(
        lpad(col("id").cast("string"), 100, "x").alias("name")
    )
    joined_df = names_df.join(broadcast_if_small(names_df, limit), "name")
    assert ("BroadcastExchange" in get_physical_plan(joined_df)) == is_broadcast
    assert joined_df.count() == 10


@pytest.mark.parametrize("stretches", [2, 7, 256])
def test_revisions_are_independent_of_line_range_count(spark, stretches):
    rng = random.Random(5)
    keys = ["hot"] * 30 + [f"k{i}" for i in range(60)]
    lines = [
        (i**3, rng.choice(keys), rng.choice([None, 1, 1, 1, 2]))
        for i in range(-50, 850)
    ]
    history, expected = defaultdict(list), []
    for line_id, key, value in lines:
        if history[key] and history[key][-1] != value:
            expected.append(
                (line_id, key, value, (history[key][-1],), len(history[key]))
            )
        if history[key][-1:] != [value]:
            history[key].append(value)
    df = spark.createDataFrame(lines, "line_id bigint, key string, value int")
    result_df = find_revisions(with_line_range(df, stretches), ["key"], ["value"])
    assert_rows_equal(result_df.drop("stretch"), expected)


def test_line_ranges_are_balanced_for_unevenly_spaced_ids(spark):
    lines_df = spark.range(40_000).select(
        (col("id") * col("id") * col("id")).alias("line_id")
    )
    sizes = dict(with_line_range(lines_df, 20).groupBy("stretch").count().collect())
    assert sum(sizes.values()) == 40_000
    assert max(sizes.values()) < 2 * 40_000 / 20


def test_connected_components_handle_long_chains_and_large_stars(spark):
    rng = random.Random(11)
    chain = rng.sample(range(100), 100)
    cycle = rng.sample(range(100, 120), 20)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *zip(cycle, cycle[1:] + cycle[:1], strict=True),
    ]
    edges += [(900, leaf) for leaf in range(200, 700)] + [(1000, 1000), (900, 200)]
    roots_df = component_roots(spark.createDataFrame(edges, "node int, other int"))
    components = [range(100), range(100, 120), [*range(200, 700), 900]]
    assert_rows_equal(
        roots_df, [(node, nodes[0]) for nodes in components for node in nodes[1:]]
    )


def test_linear_fit_matches_numpy_on_collinear_features(spark):
    rng = np.random.default_rng(1)
    a, b, noise = rng.integers(-1000, 1000, (3, 200))
    data = np.column_stack([a, b, a + b, np.full(200, 7), 3 * a - b + noise])
    df = spark.createDataFrame(
        data.tolist(), "a int, b int, both int, fixed int, y int"
    )
    fitted = df.select(fit_linear(df, ["a", "b", "both", "fixed"], "y")).collect()
    weights = np.linalg.lstsq(data[:, :4], data[:, 4])[0]
    assert [row[0] for row in fitted] == pytest.approx(data[:, :4] @ weights)


def test_linear_fit_is_exact_with_extreme_outlier(spark):
    points = [
        (a, b, 5 + a - b) for a, b in [(1, 2), (2, 1), (4, 4), (2**31 - 1, 2**31 - 1)]
    ]
    df = spark.createDataFrame(points, "a int, b int, y int")
    assert_rows_equal(df.select("a", "b", fit_linear(df, ["a", "b"], "y")), points)


@pytest.mark.parametrize("values", [[1.0], [1.0, 0.0], [1.0, 0.5, 1e-4, 0.0]])
def test_up_to_k_distinct_points_get_separate_clusters(spark, values):
    points = [([value, 1.0],) for value in values + values[:1] * 300]
    clustered_df = with_cluster(
        spark.createDataFrame(points, "point array<double>"), "point", 4
    )
    assert_rows_equal(
        clustered_df.distinct(), [([value, 1.0], i) for i, value in enumerate(values)]
    )
