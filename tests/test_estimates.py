"""Sketch estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import col, when

from crestline.plans import counties, posts
from crestline.sources.feeds_sql import COUNTY_REPORTS, TIMED_POSTS
from tests.compare import run_query


@pytest.fixture(params=["large_sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_author_estimates(spark, data_dir):
    sql = f"""
        SELECT location, date_trunc('month', day)::DATE, count(*), count(DISTINCT user_name)
        FROM {TIMED_POSTS} GROUP BY ALL"""
    exact_counts = {row[:3]: row[3] for row in run_query(data_dir, sql)}
    rows = posts.approx_location_authors(spark, data_dir).collect()
    estimates = {row[:3]: row[3] for row in rows}
    assert estimates == pytest.approx(exact_counts, rel=0.03)


def assert_heavy_hitters(heavy_hitters, exact_counts):
    total = sum(exact_counts.values())
    assert {row.location for row in heavy_hitters} >= {
        k for k, n in exact_counts.items() if n >= 0.005 * total
    }
    for location, estimate, total_posts in heavy_hitters:
        assert total_posts == total
        assert exact_counts[location] >= 0.0045 * total
        assert 0 <= estimate - exact_counts[location] <= 0.0005 * total


def test_busiest_locations(spark, data_dir):
    sql = "SELECT user_location, count(*) FROM posts WHERE user_location IS NOT NULL GROUP BY ALL"
    heavy_hitters = posts.approx_busiest_locations(spark, data_dir).collect()
    assert_heavy_hitters(heavy_hitters, dict(run_query(data_dir, sql)))


def test_busiest_locations_when_cardinality_far_exceeds_sketch_size(spark):
    bucket = col("id") % 1000
    location = (
        when(bucket < 333, "")
        .when(bucket < 338, "at the threshold")
        .when(bucket < 342, "just below")
        .otherwise(col("id").cast("string"))
    )
    df = spark.range(300_000, numPartitions=6).select(location.alias("user_location"))
    heavy_hitters = posts.find_heavy_hitter_locations(df).collect()
    assert {row.location for row in heavy_hitters} == {"", "at the threshold"}
    assert_heavy_hitters(
        heavy_hitters, dict(df.groupBy("user_location").count().collect())
    )


def test_new_case_quantiles(spark, data_dir):
    sql = f"SELECT month, list(new_cases ORDER BY new_cases) FROM {COUNTY_REPORTS} GROUP BY month"
    values_by_month = dict(run_query(data_dir, sql))
    quantile_rows = counties.approx_new_case_quantiles(spark, data_dir).collect()
    assert sorted(row.month for row in quantile_rows) == sorted(values_by_month)
    for row in quantile_rows:
        values = values_by_month[row.month]
        assert (row.reports, row.highest) == (len(values), values[-1])
        rank_tolerance = len(values) / counties.QUANTILE_ACCURACY + 1
        for quantile, estimate in {0.5: row.p50, 0.9: row.p90, 0.99: row.p99}.items():
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            assert min_rank <= max_rank
            assert (
                min_rank - rank_tolerance
                <= quantile * len(values)
                <= max_rank + rank_tolerance
            )
