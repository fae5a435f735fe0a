"""Test importing raw feed files into a data directory and running reports on the result."""

import os
from datetime import date, datetime

import pytest

from crestline import Source
from crestline.jobs.imports import run_import
from crestline.jobs.loads import post_csv_load
from crestline.plans.counties import county_daily_new_cases
from crestline.plans.posts import location_peak_day_normalized
from crestline.sources.tables import POST_COLUMNS, read_table
from tests.compare import assert_rows_equal
from tests.tables import make_county_line, write_lines


def test_reports_read_imported_tables(spark, tmp_path):
    case_counts = [("2020-03-01", 1), ("2020-03-02", 9), ("2020-03-02", 4)]
    counties_path = write_lines(
        tmp_path / "counties.csv",
        (make_county_line(d, "Alba", n) for d, n in case_counts),
    )
    # Synthetic post record.
    post = 'ann,"Alba, Tessa","two\nlines",,,,,,2020-7-5 1:2:3,,,,'
    posts_path = write_lines(tmp_path / "posts.csv", [",".join(POST_COLUMNS), post])
    data_dir = str(tmp_path / "data")
    for table, path in {
        "county_lines": counties_path,
        "posts": posts_path,
        "post_files": posts_path,
    }.items():
        run_import(spark, Source(path), data_dir, table=table)

    daily_df = county_daily_new_cases(spark, data_dir)
    assert_rows_equal(daily_df.select("cases", "new_cases"), [(1, 0), (4, 3)])
    peak_days_df = location_peak_day_normalized(spark, data_dir)
    assert_rows_equal(peak_days_df, [("alba, tessa", date(2020, 7, 5), 1, 1)])
    assert_rows_equal(
        post_csv_load(spark, data_dir).select("user_description"), [("two\nlines",)]
    )


def test_recorded_stream_is_ordered_by_file_modification_time(spark, tmp_path):
    for name, (mtime, lines) in {
        "b": (1, ["first", "second"]),
        "a": (7, ["third"]),
    }.items():
        os.utime(write_lines(tmp_path / "input" / name, lines), (mtime, mtime))
    data_dir = str(tmp_path / "data")
    run_import(spark, Source(str(tmp_path / "input")), data_dir, table="state_lines")
    early = datetime(1970, 1, 1, 0, 0, 1)
    late = datetime(1970, 1, 1, 0, 0, 7)
    expected = [(1, early, "first"), (2, early, "second"), (3, late, "third")]
    assert_rows_equal(read_table(spark, data_dir, "state_lines"), expected)


def test_unknown_table_raises_before_writing(spark, tmp_path):
    with pytest.raises(ValueError, match="county_lines"):
        run_import(spark, Source("input"), str(tmp_path), table="counties")
    assert not list(tmp_path.iterdir())
