"""Test both post export read modes against independent reference readers."""

import csv
from collections import Counter, defaultdict
from contextlib import suppress
from datetime import datetime

import pytest
from pyspark.sql.functions import regexp_extract

from crestline import Source
from crestline.jobs.loads import post_csv_linewise_read, post_csv_load, run_post_load
from crestline.jobs.peaks import run_location_day
from crestline.plans.peak_audits import location_peak_day_by_reader
from crestline.sources.posts import read_posts, read_records
from crestline.sources.tables import POST_COLUMNS, POSTS_SCHEMA, get_table_source
from crestline.streaming.posts import read_peak_days, start_peak_days
from tests.compare import assert_rows_equal, get_final_plan
from tests.tables import read_table_rows


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def split_outside_quotes(text: str, separator: str) -> list[str]:
    parts, start, in_quotes = [], 0, False
    for index, char in enumerate(text):
        in_quotes ^= char == '"'
        if char == separator and not in_quotes:
            parts.append(text[start:index])
            start = index + 1
    return [*parts, text[start:]]


def is_sound(record: str) -> bool:
    def has_valid_quoting(field: str) -> bool:
        is_quoted = len(field) > 1 and field[0] == field[-1] == '"'
        return '"' not in (field[1:-1].replace('""', "") if is_quoted else field)

    fields = split_outside_quotes(record, ",")
    return len(fields) == len(POST_COLUMNS) and all(map(has_valid_quoting, fields))


def read_expected_records(data_dir: str) -> list[tuple[int, str]]:
    expected = []
    for file_id, text in read_table_rows(data_dir, "post_files"):
        *terminated_records, last_record = split_outside_quotes(text, "\n")
        records = [
            *(record.removesuffix("\r") for record in terminated_records),
            last_record,
        ]
        expected += [(file_id, record) for record in records[1:] if record]
    return expected


def values_of(record: str) -> list[str | None]:
    fields = split_outside_quotes(record, ",")
    return [
        (next(csv.reader([f]))[0] if f.startswith('"') else f) or None for f in fields
    ]


def write_export_files(data_dir, export_dir):
    export_dir.mkdir()
    for file_id, text in read_table_rows(data_dir, "post_files"):
        (export_dir / f"{file_id}.csv").write_bytes(text.encode())
    return str(export_dir)


def test_load_returns_exactly_the_valid_records(spark, data_dir):
    valid_records = [
        (file_id, record)
        for file_id, record in read_expected_records(data_dir)
        if is_sound(record)
    ]
    expected = [(file_id, *values_of(record)) for file_id, record in valid_records]
    assert_rows_equal(post_csv_load(spark, data_dir), expected)


def test_load_from_files_quarantines_malformed_records(spark, data_dir, tmp_path):
    source = Source(write_export_files(data_dir, tmp_path / "exports"))
    loaded_df = run_post_load(spark, source, str(tmp_path / "output"))
    records = [record for _, record in read_expected_records(data_dir)]
    assert_rows_equal(
        loaded_df.drop("file_id"), map(values_of, filter(is_sound, records))
    )
    rejects_df = spark.read.parquet(str(tmp_path / "output/rejects")).select("record")
    assert_rows_equal(
        rejects_df, [(record,) for record in records if not is_sound(record)]
    )


def test_input_splits_do_not_change_records(spark, odd_dir, tmp_path, configure):
    expected = read_records(spark, get_table_source(odd_dir, "post_files")).collect()
    configure("spark.sql.files.maxPartitionBytes", 90)
    records_df = read_records(
        spark, Source(write_export_files(odd_dir, tmp_path / "exports"))
    )
    file_number = regexp_extract("file_id", r"(\d+).csv", 1).cast("int")
    records_df = records_df.withColumn("file_id", file_number)
    assert_rows_equal(records_df, expected)
    assert get_final_plan(records_df).count("FileScan") == 1


def test_all_jobs_preserve_line_endings_in_quoted_fields(spark, tmp_path):
    # Synthetic posts.
    locations = ["X\r\nY", "X\nY", "X\rY"]
    records = [f'ann,"{location}",,,,,,,2020-7-5 1:2:3,,,,' for location in locations]
    (tmp_path / "posts.csv").write_bytes(
        "\r\n".join(["\ufeffheader", *records]).encode()
    )
    source = Source(str(tmp_path / "posts.csv"))
    stream_output = str(tmp_path / "followed")
    start_peak_days(spark, source, stream_output, once=True).wait()
    for result_df in (
        run_post_load(spark, source, str(tmp_path / "loaded")).select("user_location"),
        run_location_day(spark, source, str(tmp_path / "peaks")).select("location"),
        read_peak_days(spark, stream_output).select("location"),
    ):
        assert_rows_equal(result_df, [(location,) for location in locations])


def test_linewise_read_matches_default_spark_csv_reader(spark, data_dir, tmp_path):
    export_dir = write_export_files(data_dir, tmp_path / "exports")
    result_df = post_csv_linewise_read(spark, data_dir).select(*POST_COLUMNS)
    expected = spark.read.csv(export_dir, result_df.schema, header=True).collect()
    assert_rows_equal(result_df, expected)
    assert_rows_equal(read_posts(spark, Source(export_dir, "linewise")), expected)


def compute_expected_busiest_days(posts) -> dict[str | None, tuple[str, int]]:
    daily_counts = defaultdict(Counter)
    for post in (dict(zip(POST_COLUMNS, values, strict=True)) for values in posts):
        with suppress(TypeError, ValueError):
            datetime.strptime(post["posted_at"], "%Y-%m-%d %H:%M:%S")
            if post["posted_at"].isascii():
                daily_counts[post["user_location"]][
                    post["posted_at"].partition(" ")[0]
                ] += 1
    return {
        location: (max(sorted(counts), key=counts.get), counts.total())
        for location, counts in daily_counts.items()
    }


def test_busiest_days_are_computed_per_reader(spark, data_dir, tmp_path):
    valid_records = [
        record for _, record in read_expected_records(data_dir) if is_sound(record)
    ]
    linewise_df = spark.read.csv(
        write_export_files(data_dir, tmp_path / "exports"), POSTS_SCHEMA, header=True
    )
    peaks_by_reader = [
        compute_expected_busiest_days(map(values_of, valid_records)),
        compute_expected_busiest_days(linewise_df.collect()),
    ]
    expected = []
    for location in set().union(*peaks_by_reader):
        days, counts = zip(
            *(peaks.get(location, (None, 0)) for peaks in peaks_by_reader), strict=True
        )
        expected.append((location, *days, *counts, days[0] == days[1]))
    assert {row[-1] for row in expected} == {True, False}
    assert_rows_equal(location_peak_day_by_reader(spark, data_dir), expected)
