"""Test reports on sample, edge-case and empty tables, using reference SQL where available."""

from collections import ChainMap
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame, SparkSession

from crestline.catalog import REPORTS
from crestline.jobs import case_reports_sql, deliveries_sql, loads_sql, peaks_sql
from crestline.plans import (
    audits_sql,
    counties_sql,
    county_history_sql,
    hospitals_sql,
    hotspots_sql,
    models_sql,
    peak_audits_sql,
    posts_sql,
    provinces_sql,
    states_sql,
    world_sql,
)
from crestline.storage import materialize
from crestline.streaming import cutoff_sql
from crestline.streaming import hospitals_sql as hospital_stream_sql
from crestline.streaming import posts_sql as post_stream_sql
from crestline.streaming import provinces_sql as province_stream_sql
from crestline.streaming import states_sql as state_stream_sql
from tests.compare import assert_matches_sql
from tests.conftest import MANY_PARTITIONS

_SQL_MODULES = (
    *(case_reports_sql, deliveries_sql, loads_sql, peaks_sql),
    *(
        audits_sql,
        counties_sql,
        county_history_sql,
        hospitals_sql,
        hotspots_sql,
        models_sql,
    ),
    *(peak_audits_sql, posts_sql, provinces_sql, states_sql, world_sql),
    *(
        cutoff_sql,
        hospital_stream_sql,
        post_stream_sql,
        province_stream_sql,
        state_stream_sql,
    ),
)
SQL_STATEMENTS = ChainMap(*map(vars, _SQL_MODULES))

# These have tests in test_posts.py, test_estimates.py, test_models.py and test_streaming.py.
REPORTS_WITHOUT_SQL = (
    "post_csv_load",
    "post_csv_linewise_read",
    "location_peak_day_by_reader",
    "approx_location_authors",
    "approx_busiest_locations",
    "approx_new_case_quantiles",
    "county_monotone_repair",
    "county_curve_clusters",
    "icu_week_ahead_forecast",
    "county_peak_date_forecast",
    "state_live_pace_stream",
)
REPORTS_WITH_SQL = [name for name in REPORTS if name not in REPORTS_WITHOUT_SQL]

# Run reports concurrently, since a single report on small tables leaves most cores idle.
MAX_CONCURRENT_REPORTS = 5


def start_reports(
    request: pytest.FixtureRequest, spark: SparkSession, data_dir: str
) -> Iterator[dict[str, Future[DataFrame]]]:
    """Precompute reports for the selected tests that use the requesting fixture."""

    def compute_report(name: str) -> DataFrame:
        return materialize(REPORTS[name](spark, data_dir))

    dependent_tests = (
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    )
    report_names = [test.callspec.params["name"] for test in dependent_tests]
    pool = ThreadPoolExecutor(MAX_CONCURRENT_REPORTS)
    yield {name: pool.submit(compute_report, name) for name in report_names}
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def sample_reports(request, spark, sample_dir):
    yield from start_reports(request, spark, sample_dir)


@pytest.fixture(scope="module")
def odd_reports(request, spark, odd_dir):
    session = spark.newSession()
    for setting in MANY_PARTITIONS.items():
        session.conf.set(*setting)
    yield from start_reports(request, session, odd_dir)


@pytest.fixture(scope="module")
def empty_reports(request, spark, empty_dir):
    yield from start_reports(request, spark, empty_dir)


@pytest.mark.parametrize("name", REPORTS_WITH_SQL)
def test_report_matches_sql_on_sample_tables(sample_reports, sample_dir, name):
    assert_matches_sql(
        sample_reports[name].result(), sample_dir, SQL_STATEMENTS[name.upper()]
    )


@pytest.mark.parametrize("name", REPORTS_WITH_SQL)
def test_report_matches_sql_on_edge_case_tables(odd_reports, odd_dir, name):
    assert_matches_sql(
        odd_reports[name].result(), odd_dir, SQL_STATEMENTS[name.upper()]
    )


@pytest.mark.parametrize("name", REPORTS)
def test_report_returns_no_rows_on_empty_tables(empty_reports, name):
    assert empty_reports[name].result().collect() == []
