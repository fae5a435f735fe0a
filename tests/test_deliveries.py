"""Delivery jobs produce the same tables regardless of batching, interruptions or reruns."""

import gzip
from datetime import date

import pytest

from crestline import Source
from crestline.jobs import deliveries
from crestline.jobs.deliveries_sql import (
    COUNTY_PEAK_MONTH_REFRESH,
    COUNTY_REPORT_UPSERT,
)
from crestline.jobs.peaks_sql import COUNTY_PEAK_MONTH
from crestline.sources import feeds
from crestline.sources.tables import read_table, get_table_source
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.stops import stopped_after_write
from tests.tables import (
    make_county_line,
    read_table_rows,
    write_lines,
    write_table,
    write_tables,
)

WRITES_PER_COMMIT = 3
WRITES_PER_REFRESH = 4


@pytest.mark.parametrize("write", range(1, WRITES_PER_COMMIT + 1))
def test_upsert_resumes_after_interruption(spark, odd_dir, tmp_path, write):
    source = get_table_source(odd_dir, "county_lines")
    output = str(tmp_path / "output")
    with stopped_after_write(WRITES_PER_COMMIT + write):
        deliveries.run_report_upsert(spark, source, output, per_commit=1)

    # A commit writes reports and rejects concurrently, so either write may finish first.
    commits = deliveries.get_report_table(spark, output).next_commit()
    assert commits in ((1, 2) if write == 1 else (2,))
    merged_through = date(2021, commits, 2)
    merged = [
        row
        for row in read_table_rows(odd_dir, "county_lines")
        if row[3] <= merged_through
    ]
    merged_dir = write_tables(tmp_path, county_lines=merged)
    assert_matches_sql(
        deliveries.get_report_table(spark, output).read(),
        merged_dir,
        COUNTY_REPORT_UPSERT,
    )

    reports_df = deliveries.run_report_upsert(spark, source, output, per_commit=3)
    assert_matches_sql(reports_df, odd_dir, COUNTY_REPORT_UPSERT)
    rejects_df = feeds.COUNTY_REPORTS.rejects(
        read_table(spark, odd_dir, "county_lines")
    )
    assert_rows_equal(
        spark.read.parquet(f"{output}/rejects").drop("commit"), rejects_df.collect()
    )


def test_upsert_merges_out_of_order_deliveries_exactly_once(spark, odd_dir, tmp_path):
    source = get_table_source(str(tmp_path), "county_lines")
    output = str(tmp_path / "output")
    for name, months in {"newer": (2, 4, 5), "older": (1, 3), "nothing": ()}.items():
        rows = [
            row
            for row in read_table_rows(odd_dir, "county_lines")
            if row[3].month in months
        ]
        write_table(
            tmp_path / f"county_lines.parquet/{name}.parquet", "county_lines", rows
        )
        reports_df = deliveries.run_report_upsert(spark, source, output)
    assert_matches_sql(reports_df, odd_dir, COUNTY_REPORT_UPSERT)
    assert deliveries.get_report_table(spark, output).next_commit() == 2


@pytest.mark.parametrize("write", range(1, WRITES_PER_REFRESH + 1))
def test_refresh_does_not_double_count_after_interruption(
    spark, odd_dir, tmp_path, write
):
    source = get_table_source(odd_dir, "county_lines")
    output = str(tmp_path)
    with stopped_after_write(WRITES_PER_REFRESH + write):
        deliveries.run_month_refresh(spark, source, output, per_commit=1)
    log_df = deliveries.run_month_refresh(spark, source, output, per_commit=3)
    assert_matches_sql(log_df, odd_dir, COUNTY_PEAK_MONTH_REFRESH)
    peak_months_df = (
        deliveries.get_peak_month_table(spark, output).read().drop("by_month")
    )
    assert_matches_sql(peak_months_df, odd_dir, COUNTY_PEAK_MONTH)


def test_refresh_applies_late_file_once_and_skips_processed_files(spark, tmp_path):
    source = Source(str(tmp_path / "input"))
    output = str(tmp_path / "output")
    april_dir, may_dir = (
        tmp_path / f"input/delivered_on=2020-0{month}-02" for month in (4, 5)
    )
    april_dir.mkdir(parents=True)
    (april_dir / "a b.csv.gz").write_bytes(
        gzip.compress(make_county_line("2020-03-01", "Alba", 5).encode())
    )
    deliveries.run_month_refresh(spark, source, output)

    # Corrupt the processed file so that the job fails if it reads it again.
    (april_dir / "a b.csv.gz").write_text("not compressed")
    write_lines(april_dir / "b ä%.csv", [make_county_line("2020-02-01", "Alba", 6)])
    write_lines(may_dir / "a.csv", [make_county_line("2020-04-01", "Alba", 7)])
    with stopped_after_write(WRITES_PER_REFRESH - 1):
        deliveries.run_month_refresh(spark, source, output)
    log_df = deliveries.run_month_refresh(spark, source, output)
    assert_rows_equal(
        log_df, [("Alba", date(2020, 4, 2), 2, None), ("Alba", date(2020, 5, 2), 4, 2)]
    )


def test_refresh_log_is_independent_of_file_order(spark, odd_dir, tmp_path):
    source = get_table_source(str(tmp_path), "county_lines")
    output = str(tmp_path / "output")
    rows = read_table_rows(odd_dir, "county_lines")
    names = sorted({row[1] for row in rows})
    for batch in range(3):
        batch_rows = [row for row in rows if row[1] in names[batch::3]]
        write_table(
            tmp_path / f"county_lines.parquet/{batch}.parquet",
            "county_lines",
            batch_rows,
        )
        log_df = deliveries.run_month_refresh(spark, source, output)
    assert_matches_sql(log_df, odd_dir, COUNTY_PEAK_MONTH_REFRESH)


def test_upsert_applies_corrections_from_later_file_for_same_date(spark, tmp_path):
    source = Source(str(tmp_path / "input"))
    output = str(tmp_path / "output")
    files = {
        "b.csv": [("Capa", 1), ("Brio", 1), ("Alba", 5)],
        "a.csv": [("Alba", 4), ("Dorn", 1)],
    }
    for name, reports in files.items():
        write_lines(
            tmp_path / "input" / name,
            (make_county_line("2020-03-01", *r) for r in reports),
        )
        reports_df = deliveries.run_report_upsert(spark, source, output)
    expected = [("Alba", 4), ("Brio", 1), ("Capa", 1), ("Dorn", 1)]
    assert_rows_equal(reports_df.select("county", "cases"), expected)


@pytest.mark.parametrize(
    "job", [deliveries.run_report_upsert, deliveries.run_month_refresh]
)
def test_cutoff_date_defers_incomplete_delivery(spark, tmp_path, job):
    source = Source(str(tmp_path / "input"))
    output = str(tmp_path / "output")

    def write_delivery(day, county):
        file = tmp_path / f"input/delivered_on={day}/{county}.csv"
        write_lines(file, [make_county_line("2020-03-01", county, 5)])

    write_delivery("2020-04-01", "Alba")
    write_delivery("2020-04-02", "Brio")
    assert_rows_equal(
        job(spark, source, output, through="2020-04-01").select("county"), [("Alba",)]
    )
    write_delivery("2020-04-02", "Capa")
    assert_rows_equal(
        job(spark, source, output).select("county"), [("Alba",), ("Brio",), ("Capa",)]
    )
