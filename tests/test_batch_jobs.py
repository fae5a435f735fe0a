"""End-to-end batch job tests, from text input to output files, with hand-computed expectations."""

import json
from datetime import date

import pytest

from crestline import Source
from crestline.jobs import loads, peaks
from crestline.jobs.case_reports import run_case_table
from crestline.jobs.common import InvalidLineError, screened
from crestline.jobs.loads_sql import BAD_LINE_QUARANTINE
from crestline.jobs.peaks_sql import DAILY_ICU_SHARE_PEAK
from crestline.plans.hospitals import icu_peaks
from crestline.sinks.output import OutputLayout
from crestline.sources.feeds import HOSPITALS_RAW, PROVINCE_HEADER, WORLD_HEADER
from crestline.sources.tables import POST_COLUMNS, get_table_source
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.tables import (
    make_county_line,
    make_hospital_line,
    make_province_line,
    read_output_lines,
    make_world_line,
    write_lines,
)


@pytest.fixture
def output(tmp_path):
    return tmp_path / "output"


@pytest.fixture
def text_source(tmp_path):
    def write_source(*lines, name="feed.csv", format="text"):
        write_lines(tmp_path / "input" / name, lines)
        return Source(str(tmp_path / "input"), format)

    return write_source


def read_result_documents(output):
    return sorted(map(json.loads, read_output_lines(output / "result")), key=str)


def rejects(spark, output, *columns):
    return spark.read.parquet(str(output / "rejects")).select(*columns)


def test_death_increase_counts_decreases_and_month_after_last_report(
    spark, text_source, output
):
    source = text_source(
        WORLD_HEADER,
        make_world_line("1/31/2020", "Brio", "10.0"),
        make_world_line("01/31/2020", "Alba", "10.0"),
        make_world_line("02/28/2020", "Alba", "900.0"),
        make_world_line("02/29/2020", "Alba", "12.0"),
        make_world_line("02/29/2020", "Brio", "3.5"),
        WORLD_HEADER,
        make_world_line("12/31/2020", "Alba", "50.0"),
        make_world_line("1/31/2021", "Alba", "900.0"),
        make_world_line("1/31/2020", "Alba", "900.0", country="Elsewhere"),
        "cut,short",
    )
    for _ in range(2):
        peaks.run_death_increase(spark, source, str(output))
    assert read_result_documents(output) == [
        {"month": 1, "province": "Alba", "increase": 10},
        {"month": 12, "province": "Alba", "increase": 50},
        {"month": 2, "province": "Brio", "increase": 6},
        {"month": 3, "province": "Alba", "increase": 12},
    ]
    assert_rows_equal(
        rejects(spark, output, "raw_line", "reason"), [("cut,short", "short")]
    )

    other_country_df = peaks.run_death_increase(
        spark, source, str(output), country="Elsewhere"
    )
    assert_rows_equal(other_country_df, [(1, "Alba", 900), (2, "Alba", 900)])


def test_fail_mode_allows_headers_but_raises_on_invalid_line_from_any_country(
    spark, text_source, output
):
    source = text_source(WORLD_HEADER, make_world_line("12/31/2020", "Alba", 1))
    assert (
        peaks.run_death_increase(spark, source, str(output), on_error="fail").count()
        == 1
    )
    text_source(
        make_world_line("never", "Alba", 1, country="Elsewhere"), name="more.csv"
    )
    with pytest.raises(InvalidLineError, match="never"):
        peaks.run_death_increase(spark, source, str(output), on_error="fail")


def test_icu_share_is_written_as_sorted_text(spark, text_source, output):
    source = text_source(
        make_hospital_line("2020-03-03", "Alba", 1, 10_000),
        make_hospital_line("2020-03-02", "Brio", 1, 3),
        make_hospital_line("2020-03-02", "Alba", 2, 6),
        make_hospital_line("2020-03-01", "Alba", 5, 0),
        make_hospital_line("2020-03-01", "Brio", "n/a", 1),
    )
    peaks.run_icu_share(spark, source, str(output))
    expected = [
        "2020-03-01\t,0.0",
        "2020-03-02\tAlba,0.33333334",
        "2020-03-03\tAlba,1.0E-4",
    ]
    assert read_output_lines(output / "result") == expected
    assert_rows_equal(rejects(spark, output, "reason"), [("count",)])


def test_icu_merge_parses_percent_signs_and_escaped_names(spark, text_source, output):
    text_source("d1\tBrio,0.5%", "d2\t,0.0", "d3\ta\\u0009b,1.0E-4", name="first")
    source = text_source("d1\tAlba,0.5", "d1\tCapa,0.25", "d2\t,0.0", name="second")
    merged_df = peaks.run_icu_merge(spark, source, str(output))
    assert_rows_equal(
        merged_df.drop("ratio"), [("d1", "Alba", 3), ("d2", "", 2), ("d3", "a\tb", 1)]
    )
    assert read_output_lines(output / "result") == [
        "d1\tAlba,0.5",
        "d2\t,0.0",
        "d3\ta\tb,1.0E-4",
    ]


def test_icu_share_preserves_special_characters_in_names(spark, text_source, output):
    names = ["A\\B", "a\\u0009", "a\tb", "\ufeffA"]
    source = text_source(
        *(make_hospital_line(day, name, 1, 2) for day, name in enumerate(names))
    )
    peaks.run_icu_share(spark, source, str(output))
    expected = [f"{day}\t{name},0.5" for day, name in enumerate(names)]
    assert read_output_lines(output / "result") == expected


def test_merged_per_file_peaks_match_single_run_over_all_files(
    spark, odd_dir, tmp_path, output
):
    peaks.run_icu_by_file(
        spark, get_table_source(odd_dir, "hospital_lines"), str(tmp_path / "runs")
    )
    merged_df = peaks.run_icu_merge(
        spark, Source(str(tmp_path / "runs/result")), str(output)
    )
    assert_matches_sql(merged_df.drop("merged_lines"), odd_dir, DAILY_ICU_SHARE_PEAK)


def test_case_table_ingests_text_from_all_five_feeds(spark, tmp_path, output):
    lines_by_feed = {
        "province": [PROVINCE_HEADER, make_province_line("2020-03-01", "R", "Alba", 7)],
        "hospital": [make_hospital_line("2020-03-01", "R", 1, 2)],
        "county": [
            make_county_line("2020-03-01", "Brio", *counts)
            for counts in ((9, "2.9"), (8, ""))
        ],
        "state": ["20200301,Tessa,5", "20200302,Tessa,n/a"],
        "world": [WORLD_HEADER, make_world_line("3/1/2020", '"A, B"', "3.0", "Isles")],
    }
    paths = {
        feed: write_lines(tmp_path / f"{feed}.csv", lines_by_feed[feed])
        for feed in lines_by_feed
    }
    for _ in range(2):
        run_case_table(spark, str(output), **paths)
    expected = [
        ("province", "R", "Alba", 7, None),
        ("hospital", "ORV", "R", 9, 0),
        ("county", "Tessa", "Brio", 8, None),
        ("state", None, "Tessa", 5, None),
        ("world", "Isles", "A, B", 100, 3),
    ]
    assert_rows_equal(
        spark.read.parquet(str(output / "result")).drop("day", "line_id"), expected
    )
    assert_rows_equal(
        rejects(spark, output, "feed", "raw_line"), [("state", "20200302,Tessa,n/a")]
    )


def test_county_month_sums_last_non_empty_field_across_years(
    spark, text_source, output
):
    source = text_source(
        make_county_line("2020-03-01", "Years", 99, "2.9"),
        make_county_line("2021-03-01", "Years", 99, "2.9"),
        make_county_line("2020-02-01", "Years", 99, "3.0"),
        make_county_line("2020-05-01", "Tied", 1, "2.0"),
        make_county_line("2020-04-01", "Tied", 1, "2.0"),
        make_county_line("2020-06-01", "No deaths", 7),
        make_county_line("2020-01-01", "No deaths", 9, "1.0"),
        make_county_line("2020-06-01", "Calm", 5, "0.0"),
        "date,county,state,code,cases,deaths",
    )
    peaks.run_county_month(spark, source, str(output))
    assert read_output_lines(output / "result") == [
        "Calm\t0",
        "No deaths\t6",
        "Tied\t4",
        "Years\t3",
    ]
    assert_rows_equal(rejects(spark, output, "reason"), [("date",)])


@pytest.mark.usefixtures("many_partitions")
def test_county_export_files_are_ordered_by_line_number(spark, sample_dir, output):
    source = Source(f"{sample_dir}/county_lines.parquet", "parquet")
    numbered_lines = sorted(
        peaks.run_county_export(spark, source, str(output)).collect()
    )
    assert len(list(output.glob("result/part-*"))) > 1
    assert numbered_lines == list(
        enumerate(read_output_lines(output / "result"), start=1)
    )


@pytest.mark.parametrize(
    "job",
    [
        peaks.run_icu_share,
        peaks.run_icu_merge,
        peaks.run_county_month,
        peaks.run_county_export,
    ],
)
def test_text_jobs_fail_without_writing_if_output_exists(
    spark, text_source, output, job
):
    output.mkdir()
    with pytest.raises(FileExistsError):
        job(spark, text_source("x"), str(output))
    assert not list(output.iterdir())


@pytest.mark.parametrize(
    ("format", "busiest"), [("text", "2020-7-5"), ("linewise", "2020-07-05")]
)
def test_location_day_reads_quoted_csv(spark, text_source, output, format, busiest):
    # Synthetic posts. The second has an embedded newline, so a linewise read splits the record.
    source = text_source(
        ",".join(POST_COLUMNS),
        'ann,"Alba, Tessa",,,,,,,2020-7-5 1:2:3,,,,',
        'bo,"Alba, Tessa","two\nlines",,,,,,2020-7-5 4:5:6,,,,',
        'cy,"Alba, Tessa",,,,,,,2020-07-05 01:02:03,,,,',
        "di,,,,,,,,2020-08-01 01:02:03,,,,",
        "ed,Brio,,,,,,,2020-02-30 01:02:03,,,,",
        format=format,
    )
    for _ in range(2):
        peaks.run_location_day(spark, source, str(output))
    assert read_result_documents(output) == [
        {"location": "Alba, Tessa", "day": busiest},
        {"location": None, "day": "2020-08-01"},
    ]


def test_world_load_records_file_name_and_line_number_of_rejects(
    spark, text_source, output
):
    source = text_source(
        WORLD_HEADER, make_world_line("1/31/2020", '"A, B"', "3.0"), "cut,short"
    )
    for _ in range(2):
        result_df = loads.run_world_load(spark, source, str(output))
    assert_rows_equal(
        result_df.select("day", "province", "deaths"), [(date(2020, 1, 31), "A, B", 3)]
    )
    (rejected_row,) = rejects(
        spark, output, "file_name", "line_no", "raw_line"
    ).collect()
    assert rejected_row.file_name.endswith("/feed.csv")
    assert rejected_row[1:] == (3, "cut,short")


def test_hospital_load_fails_drops_or_quarantines(spark, text_source, output):
    source = text_source(make_hospital_line("2020-03-01", "Alba", 1, 2), "cut,short")

    def load_and_verify(on_error):
        result_df = loads.run_hospital_load(
            spark, source, str(output), on_error=on_error
        )
        assert_rows_equal(
            result_df.select("region", "ratio", "adds_up"), [("Alba", 0.5, True)]
        )

    load_and_verify("drop")
    assert not (output / "rejects").exists()
    load_and_verify("quarantine")
    assert_rows_equal(rejects(spark, output, "raw_line"), [("cut,short",)])
    with pytest.raises(ValueError, match="on_error"):
        load_and_verify("ignore")
    with pytest.raises(InvalidLineError, match=r"feed.csv \(short\): cut,short"):
        load_and_verify("fail")
    assert spark.read.parquet(str(output / "result")).count() == 1


def test_county_gate_publishes_each_valid_file_once(spark, text_source, output):
    alba_line = make_county_line("2020-03-01", "Alba", 1)
    brio_line = make_county_line("2020-03-01", "Brio", 1)
    text_source(alba_line, alba_line, name="clean.csv")
    source = text_source(brio_line, "", name="flawed.csv")

    def validate_and_publish():
        validation_df = loads.run_county_gate(spark, source, str(output)).drop(
            "file_name"
        )
        published_rows = spark.read.parquet(str(output / "result")).collect()
        return validation_df, sorted(row.raw_line for row in published_rows)

    for _ in range(2):
        validation_df, published_lines = validate_and_publish()
        assert_rows_equal(validation_df, [(2, 0, None, True), (2, 1, 2, False)])
        assert published_lines == [alba_line, alba_line]
        assert_rows_equal(rejects(spark, output, "raw_line"), [(brio_line,), ("",)])

    text_source(brio_line, name="flawed.csv")
    validation_df, published_lines = validate_and_publish()
    assert_rows_equal(validation_df, [(2, 0, None, True), (1, 0, None, True)])
    assert published_lines == [alba_line, alba_line, brio_line]

    text_source(alba_line, brio_line, name="clean.csv")
    text_source(brio_line, name="new.csv")
    with pytest.raises(loads.ChangedFileError, match="clean.csv"):
        validate_and_publish()
    assert spark.read.parquet(str(output / "result")).count() == 4


def test_quarantine_job_is_idempotent(spark, odd_dir, output):
    for _ in range(2):
        quarantine_df = loads.run_quarantine(
            spark, Source(odd_dir, "parquet"), str(output)
        )
    assert_matches_sql(quarantine_df, odd_dir, BAD_LINE_QUARANTINE)


def test_single_scan_computes_peaks_and_preserves_duplicate_rejects(spark, output):
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(batch.num_rows)
            yield batch

    lines = [
        make_hospital_line("d", "Alba", 1, 2),
        *[make_hospital_line("d", "Brio", "n/a", 2)] * 5,
    ]
    lines_df = spark.createDataFrame(
        [(line,) for line in lines], "raw_line string"
    ).coalesce(2)
    instrumented_df = lines_df.mapInArrow(count_rows, lines_df.schema)
    layout = OutputLayout(str(output))
    with screened(
        instrumented_df, HOSPITALS_RAW, layout, "quarantine", icu_peaks
    ) as result_df:
        assert_rows_equal(result_df, [("d", "Alba", 0.5)])
    assert_rows_equal(
        rejects(spark, output, "*"), [(line, "count") for line in lines[1:]]
    )
    assert rows_scanned.value == len(lines)
