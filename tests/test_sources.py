"""Test feed layout parsing and reading lines from text files."""

import gzip
import os
from datetime import date, datetime

from pyspark.sql.functions import col

from crestline import Source
from crestline.sources import feeds
from crestline.sources.lines import assign_line_ids, read_delivered_lines, read_header
from tests.compare import assert_rows_equal
from tests.tables import make_world_line, write_lines

VALID_LINE = make_world_line("1/31/2020", '"Isles, ""Outer"""', "3.0")


def create_raw_lines_df(spark, lines):
    return spark.createDataFrame([(line,) for line in lines], "raw_line string")


def test_invalid_lines_get_first_matching_reject_reason(spark):
    # Intentionally malformed lines.
    expected_reasons = {
        "": "blank",
        make_world_line("1/31/2020", '"open', 1): "quoting",
        "1,never": "short",
        make_world_line("never", "Isles, Outer", 1): "long",
        make_world_line("2/30/2020", "Alba", ""): "date",
        make_world_line("1/31/2020", "Alba", '""'): "missing",
        make_world_line("1/31/2020", "Alba", "n/a"): "count",
    }
    lines_df = create_raw_lines_df(
        spark,
        [feeds.WORLD_HEADER, VALID_LINE, *expected_reasons, f"﻿{feeds.WORLD_HEADER}"],
    )
    assert_rows_equal(feeds.WORLD_DEATHS.rejects(lines_df), expected_reasons.items())
    valid_df = feeds.WORLD_DEATHS.parse(lines_df).drop("raw_line")
    assert_rows_equal(
        valid_df, [(date(2020, 1, 31), 'Isles, "Outer"', "Mainland China", 3)]
    )


def test_reads_header_from_file_with_multiple_splits(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", 64)
    path = write_lines(tmp_path / "feed.csv", ["day,,cases", *["1,2,3"] * 100])
    assert read_header(spark, path) == ["day", "", "cases"]
    assert read_header(spark, write_lines(tmp_path / "empty.csv", [])) == []


def test_lines_are_numbered_across_splits_files_and_deliveries(
    spark, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", 700)
    files = ["2021-01-02/a.csv", "2021-01-02/b.csv", "2021-02-02/a.csv"]
    for file in reversed(files):
        write_lines(
            tmp_path / f"delivered_on={file}",
            (f"{file},{line_no}" for line_no in range(1, 101)),
        )
    (tmp_path / "delivered_on=2021-02-02/z.csv.gz").write_bytes(
        gzip.compress(b"\nzipped")
    )

    lines_df = read_delivered_lines(spark, Source(str(tmp_path)))
    assert lines_df.select("block_start").distinct().count() > 2
    numbered_rows = sorted(assign_line_ids(lines_df).collect())
    expected = [
        (line_no, f"{file},{line_no}") for file in files for line_no in range(1, 101)
    ]
    assert [(row.line_no, row.raw_line) for row in numbered_rows] == [
        *expected,
        (1, ""),
        (2, "zipped"),
    ]
    assert len({row.line_id for row in numbered_rows}) == len(numbered_rows)

    second_delivery_df = lines_df.filter(col("delivered_on") == "2021-02-02")
    assert_rows_equal(assign_line_ids(second_delivery_df), numbered_rows[200:])


def test_delivery_date_falls_back_to_mtime_without_date_partitions(spark, tmp_path):
    mtime = datetime.fromisoformat("2021-02-02T20:00:00+00:00").timestamp()
    os.utime(write_lines(tmp_path / "a.csv", ["x"]), (mtime, mtime))
    lines_df = read_delivered_lines(spark, Source(str(tmp_path)))
    assert lines_df.first().delivered_on == date(2021, 2, 2)
