"""Test streaming jobs across multiple triggers, after restarts, and on live text files."""

import os
import random
import time
from collections.abc import Callable
from datetime import date, datetime, timedelta, timezone
from pathlib import Path
from threading import Thread
from typing import NamedTuple

import pytest
from pyspark.sql import DataFrame, SparkSession

from crestline import Source
from crestline.sources import feeds
from crestline.sources.layout import Layout
from crestline.sources.tables import read_table, get_table_source
from crestline.streaming import (
    cutoff,
    cutoff_sql,
    hospitals,
    hospitals_sql,
    posts,
    posts_sql,
    provinces,
    provinces_sql,
    states,
    states_sql,
)
from tests.compare import assert_matches_sql, assert_rows_equal, run_query
from tests.stops import stopped_after_write
from tests.tables import (
    make_hospital_line,
    post,
    make_province_line,
    make_received_rows,
    make_state_line,
    read_output_documents,
    read_output_json_files,
    read_table_rows,
    write_lines,
    write_table,
)


class StreamingJobSpec(NamedTuple):
    start: Callable
    table: str
    read: Callable[[SparkSession, str], DataFrame]
    sql: str
    writes_per_trigger: int
    quarantines_by: Layout | None = None


def make_table_reader(table: Callable) -> Callable[[SparkSession, str], DataFrame]:
    return lambda spark, output_dir: table(spark, output_dir).read()


STREAMING_JOBS = [
    StreamingJobSpec(
        provinces.start_province_peaks,
        "province_lines",
        provinces.read_documents,
        provinces_sql.PROVINCE_BATCH_DOCUMENTS,
        writes_per_trigger=3,
        quarantines_by=feeds.PROVINCES_RAW,
    ),
    StreamingJobSpec(
        provinces.start_own_header_peaks,
        "province_lines",
        provinces.read_accounts,
        provinces_sql.PROVINCE_OWN_HEADER_STREAM,
        writes_per_trigger=4,
    ),
    StreamingJobSpec(
        provinces.start_province_load,
        "province_lines",
        provinces.read_reports,
        provinces_sql.PROVINCE_FEED_LOAD,
        writes_per_trigger=0,
        quarantines_by=feeds.PROVINCE_TOTALS,
    ),
    StreamingJobSpec(
        provinces.start_running_peaks,
        "province_lines",
        make_table_reader(provinces.peak_table),
        provinces_sql.RUNNING_PROVINCE_PEAK,
        writes_per_trigger=1,
        quarantines_by=feeds.PROVINCES_RAW,
    ),
    StreamingJobSpec(
        provinces.start_leader_changelog,
        "province_lines",
        provinces.read_changelog,
        provinces_sql.PROVINCE_LEADER_CHANGELOG,
        writes_per_trigger=4,
        quarantines_by=feeds.PROVINCES_RAW,
    ),
    StreamingJobSpec(
        cutoff.start_closing_peaks,
        "province_lines",
        cutoff.read_closing_peaks,
        cutoff_sql.PROVINCE_PEAK_LATE_CUTOFF,
        writes_per_trigger=5,
        quarantines_by=feeds.PROVINCE_TOTALS,
    ),
    StreamingJobSpec(
        states.start_state_increases,
        "state_lines",
        states.read_increases,
        states_sql.STATE_PEAK_INCREASE_STREAM,
        writes_per_trigger=3,
    ),
    StreamingJobSpec(
        states.start_running_increases,
        "state_lines",
        states.read_running_increases,
        states_sql.RUNNING_STATE_INCREASE,
        writes_per_trigger=4,
    ),
    StreamingJobSpec(
        states.start_state_load,
        "state_lines",
        states.read_reports,
        states_sql.STATE_REPLAY_DEDUP_STREAM,
        writes_per_trigger=1,
        quarantines_by=feeds.STATE_REPORTS,
    ),
    StreamingJobSpec(
        states.start_batch_health,
        "state_lines",
        states.read_health,
        states_sql.STATE_BATCH_HEALTH,
        writes_per_trigger=2,
    ),
    StreamingJobSpec(
        hospitals.start_running_icu_peaks,
        "hospital_lines",
        make_table_reader(hospitals.peak_table),
        hospitals_sql.RUNNING_ICU_PEAK_CORRECTED,
        writes_per_trigger=3,
        quarantines_by=feeds.HOSPITAL_LOADS,
    ),
    StreamingJobSpec(
        posts.start_peak_days,
        "posts",
        posts.read_peak_days,
        posts_sql.RUNNING_LOCATION_PEAK_DAY,
        writes_per_trigger=2,
    ),
    StreamingJobSpec(
        posts.start_peak_hours,
        "posts",
        posts.read_peak_hours,
        posts_sql.LOCATION_PEAK_WINDOW_STREAM,
        writes_per_trigger=2,
    ),
    StreamingJobSpec(
        posts.start_bursts,
        "posts",
        posts.read_bursts,
        posts_sql.LOCATION_POST_BURSTS_STREAM,
        writes_per_trigger=1,
    ),
]


class LandingDirectory:
    """A source directory that streams a table's rows as Parquet files, one file per trigger."""

    def __init__(self, base_dir: Path, table: str) -> None:
        self._folder = base_dir / "landing"
        self._table = table
        self.source = Source(str(self._folder), "parquet", {"maxFilesPerTrigger": "1"})
        self.output = str(base_dir / "output")

    def add(self, *files: list[tuple]) -> None:
        for rows in files:
            file_index = len(list(self._folder.glob("*")))
            write_table(self._folder / f"{file_index}.parquet", self._table, rows)
            os.utime(
                self._folder / f"{file_index}.parquet",
                (1e9 + file_index, 1e9 + file_index),
            )

    def run(self, spark: SparkSession, start: Callable, **job_kwargs: int) -> None:
        start(spark, self.source, self.output, once=True, **job_kwargs).wait()


@pytest.mark.parametrize("job", STREAMING_JOBS, ids=lambda job: job.start.__name__)
def test_trigger_boundaries_and_restarts_do_not_change_result(
    spark, odd_dir, tmp_path, job
):
    """Split batches across files and interrupt a trigger after its first and last writes."""
    rows = read_table_rows(odd_dir, job.table)
    landing = LandingDirectory(tmp_path, job.table)
    landing.add(rows[:301], rows[301:310])
    first_run_kwargs = (
        {"whole_batches": False} if job.start is cutoff.start_closing_peaks else {}
    )
    landing.run(spark, job.start, **first_run_kwargs)
    landing.add(rows[310:650])
    for write_count in (
        sorted({1, job.writes_per_trigger}) if job.writes_per_trigger else ()
    ):
        with stopped_after_write(write_count):
            landing.run(spark, job.start)
    landing.add([], rows[650:])
    landing.run(spark, job.start)

    assert_matches_sql(job.read(spark, landing.output), odd_dir, job.sql)
    if job.quarantines_by:
        expected_rejects_df = job.quarantines_by.rejects(
            read_table(spark, odd_dir, job.table)
        )
        rejects_df = spark.read.parquet(f"{landing.output}/rejects").drop("commit")
        assert_rows_equal(rejects_df, expected_rejects_df.collect())
    assert not spark.streams.active


def test_live_text_source_produces_one_document_per_batch(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "output")
    landing_dir.mkdir()
    files = {
        "first": [
            feeds.PROVINCE_HEADER,
            *(make_province_line("d", "R", p, "+07") for p in "BA"),
        ],
        "second": ["cut,short"],
        "third": [make_province_line("d", "R", "C", 1)],
    }
    job = provinces.start_province_peaks(
        spark, Source(str(landing_dir)), output_dir, seconds=1
    )
    try:
        for name, lines in files.items():
            os.link(write_lines(tmp_path / name, lines), landing_dir / name)
            for query in job.queries:
                query.processAllAvailable()
    finally:
        job.stop()

    assert read_output_json_files(tmp_path / "output/result") == [
        {"content": [["d", "R", "A", "7"]]},
        {"content": []},
        {"content": [["d", "R", "C", "1"]]},
    ]
    assert_rows_equal(
        spark.read.parquet(f"{output_dir}/rejects").select("raw_line"), [("cut,short",)]
    )
    batch_start = provinces.read_documents(spark, output_dir).first().batch_start
    batch_age = datetime.now(timezone.utc) - batch_start.replace(tzinfo=timezone.utc)
    assert timedelta(0) < batch_age < timedelta(minutes=10)


def test_message_source_produces_one_line_per_value(spark, tmp_path):
    rate_source = Source("", "rate-micro-batch", {"rowsPerBatch": "3"})
    provinces.start_province_load(spark, rate_source, str(tmp_path), once=True).wait()
    rejects_df = spark.read.parquet(str(tmp_path / "rejects")).drop("received_at")
    assert_rows_equal(rejects_df, [("0", "short"), ("1", "short"), ("2", "short")])


@pytest.mark.parametrize(
    "start", [provinces.start_province_peaks, states.start_state_increases]
)
def test_independent_batches_accept_out_of_order_lines(spark, odd_dir, tmp_path, start):
    (job,) = (job for job in STREAMING_JOBS if job.start is start)
    rows = read_table_rows(odd_dir, job.table)
    landing = LandingDirectory(tmp_path, job.table)
    random.Random(1).shuffle(rows)
    landing.add(rows[:400], rows[400:405], rows[405:])
    landing.run(spark, start)
    assert_matches_sql(job.read(spark, landing.output), odd_dir, job.sql)


@pytest.mark.parametrize(
    "report", [states.state_peak_increase_stream, states.running_state_increase]
)
def test_increases_match_sql_when_trigger_spans_multiple_tasks(
    spark, odd_dir, monkeypatch, report
):
    monkeypatch.setattr("crestline.operators.ordering.ROWS_PER_TASK", 3)
    reference_sql = getattr(states_sql, report.__name__.upper())
    assert_matches_sql(report(spark, odd_dir), odd_dir, reference_sql)


def test_header_is_read_from_first_line_of_feed_file(spark, tmp_path):
    header = make_province_line("d", "R", "looks valid", 99)
    line = make_province_line("d", "R", "A", 1)
    feed_path = write_lines(
        tmp_path / "feed.csv", [header, line, f"{header},,", feeds.PROVINCE_HEADER]
    )
    source = Source(feed_path)
    output_dir = str(tmp_path / "output")
    with pytest.raises(ValueError, match="header_file"):
        provinces.start_own_header_peaks(spark, source, output_dir, once=True)
    provinces.start_own_header_peaks(
        spark, source, output_dir, header_file=feed_path, once=True
    ).wait()

    assert read_output_json_files(tmp_path / "output/result") == [
        {"content": [["d", "R", "A", "1"]]}
    ]
    batch_stats_df = provinces.read_accounts(spark, output_dir).drop("batch_start")
    assert_rows_equal(batch_stats_df, [(header.split(","), 2, 1, 1)])
    rejects_df = spark.read.parquet(f"{output_dir}/rejects").select("raw_line")
    assert_rows_equal(rejects_df, [(feeds.PROVINCE_HEADER,)])


def test_slow_trigger_delays_live_batches_without_merging_them(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "output")
    landing_dir.mkdir()
    job = states.start_state_increases(
        spark, Source(f"{landing_dir}/*"), output_dir, report_pace=True
    )
    try:
        first_batch_start = int(time.time()) + 1
        for second in (0, 1):
            lines = [
                make_state_line("20200301", "A", 1),
                make_state_line("20200401", "A", 5 + second),
            ]
            arrival_time = first_batch_start + second + 0.5
            os.utime(
                write_lines(tmp_path / f"held/{second}.csv", lines),
                (arrival_time, arrival_time),
            )
        time.sleep(first_batch_start + 3 - time.time())
        (landing_dir / "both").symlink_to(tmp_path / "held")
        job.queries[0].processAllAvailable()
    finally:
        job.stop()

    documents = read_output_documents(tmp_path / "output/result")
    assert documents == [
        {"state": "A", "monthly_increase": increase} for increase in (4, 5)
    ]
    older_batch, newer_batch = sorted(
        states.read_batch_latency(spark, output_dir).collect()
    )
    assert older_batch.delay_seconds == pytest.approx(
        newer_batch.delay_seconds + 1, abs=0.01
    )
    assert 0 < newer_batch.waited_seconds < newer_batch.delay_seconds


def test_latency_report_includes_every_batch_with_documents(spark, sample_dir):
    reference_sql = f"SELECT batch_start, count(*) FROM ({states_sql.STATE_PEAK_INCREASE_STREAM}) GROUP BY 1"
    latency_df = states.state_live_pace_stream(spark, sample_dir).filter(
        "delay_seconds > 0"
    )
    assert_rows_equal(
        latency_df.select("batch_start", "documents"),
        run_query(sample_dir, reference_sql),
    )


@pytest.mark.parametrize(
    ("start", "most_jobs"),
    [
        (states.start_state_increases, 5),
        (states.start_batch_health, 6),
        (states.start_running_increases, 20),
    ],
)
def test_spark_job_count_per_trigger_stays_bounded(spark, tmp_path, start, most_jobs):
    landing = LandingDirectory(tmp_path, "state_lines")
    files = [
        make_received_rows((second, make_state_line("20200301", "A", second % 2)))
        for second in range(3)
    ]
    landing.add(*files[:2])
    landing.run(spark, start)
    landing.add(files[2])
    job = start(spark, landing.source, landing.output, once=True)
    job.wait()
    spark_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup(
        job.queries[0].runId
    )
    assert 0 < len(spark_job_ids) <= most_jobs


def test_lower_count_in_later_run_does_not_rewrite_stored_peak(spark, tmp_path):
    landing = LandingDirectory(tmp_path, "posts")
    result_dir = tmp_path / "output/result"
    landing.add([post("Alba", "2020-07-01 01:00:00")] * 5)
    landing.run(spark, posts.start_peak_days)
    initial_files = set(result_dir.rglob("part-*"))
    landing.add([post("Alba", "2020-07-02 01:00:00")])
    landing.run(spark, posts.start_peak_days)
    assert set(result_dir.rglob("part-*")) == initial_files
    assert read_output_documents(result_dir) == [
        {"location": "Alba", "day": "2020-07-01", "post_count": 5}
    ]


def test_updated_sum_rewrites_only_affected_state_and_its_successor(spark, tmp_path):
    landing = LandingDirectory(tmp_path, "state_lines")
    for records in ([("A", 1), ("B", 2), ("C", 4), ("D", 8)], [("B", 10)]):
        landing.add(
            make_received_rows(
                *((0, make_state_line("20200301", *record)) for record in records)
            )
        )
        landing.run(spark, states.start_running_increases)
    documents = read_output_documents(tmp_path / "output/result")
    assert [
        (document["state"], document["increase_across"]) for document in documents
    ] == [*zip("ABCD", (0, 11, -8, 4), strict=True)]
    rewritten_df = spark.read.parquet(f"{landing.output}/state/documents/*1")
    assert_rows_equal(rewritten_df.select("state"), [("B",), ("C",)])


def test_increases_are_computed_across_states_within_each_batch(spark, tmp_path):
    landing = LandingDirectory(tmp_path, "state_lines")
    records = [("20200301", "A", 10), ("20210315", "A", " 5 "), ("20200401", "A", 12)]
    records += [("20200301", "B", 100), ("20200301", "C", "12.0"), ("20200301", "D", 1)]
    first_batch = [(0, make_state_line(*record)) for record in records]
    landing.add(
        make_received_rows(
            *first_batch, (1, "cut,short"), (2, make_state_line("20200301", "E", 50))
        )
    )
    landing.run(spark, states.start_state_increases)

    result_dir = tmp_path / "output/result"
    assert len(list(result_dir.glob("batch_start=*"))) == 2
    expected_increases = {"A": 0, "B": 88, "D": -99, "E": 0}
    assert read_output_documents(result_dir) == [
        {"state": state, "monthly_increase": increase}
        for state, increase in expected_increases.items()
    ]
    rejects_df = spark.read.parquet(f"{landing.output}/rejects")
    assert_rows_equal(rejects_df.select("raw_line"), [("cut,short",)])


@pytest.mark.parametrize(
    "start", [provinces.start_leader_changelog, cutoff.start_closing_peaks]
)
def test_lines_from_out_of_order_batch_are_quarantined(spark, tmp_path, start):
    def make_report_rows(second, day, province):
        return make_received_rows(
            (second, make_province_line(f"2020-03-{day}", "R", province, second))
        )

    landing = LandingDirectory(tmp_path, "province_lines")
    landing.add(
        make_report_rows(5, 11, "first"),
        make_report_rows(4, 12, "behind"),
        make_report_rows(10, 31, "next"),
    )
    landing.run(spark, start)
    rejects_df = spark.read.parquet(f"{landing.output}/rejects")
    assert_rows_equal(
        rejects_df.selectExpr("reason", "raw_line LIKE '%behind%'"),
        [("out_of_order", True)],
    )
    result_df = spark.read.parquet(f"{landing.output}/result").filter(
        "province != 'next'"
    )
    assert_rows_equal(result_df.select("province"), [("first",)])


def test_batch_health_counts_out_of_order_line_in_its_own_batch(spark, tmp_path):
    landing = LandingDirectory(tmp_path, "state_lines")
    landing.add(
        make_received_rows((0, "a"), (2, "b")),
        make_received_rows((0, "c"), (1, "a")),
        make_received_rows((3, "c")),
    )
    landing.run(spark, states.start_batch_health)
    health_rows = sorted(states.read_health(spark, landing.output).collect())
    counts = [(row.line_count, row.replayed_lines) for row in health_rows]
    assert counts == [(2, 0), (1, 1), (1, 0), (1, 1)]


def test_batch_health_does_not_count_duplicates_in_first_seen_batch_as_replays(
    spark, tmp_path
):
    landing = LandingDirectory(tmp_path, "state_lines")
    duplicated_lines = ["a", "", None] * 2
    landing.add(
        make_received_rows(
            *((second, line) for second in (0, 1) for line in duplicated_lines)
        ),
        make_received_rows((0, "a"), (1, "b"), (1, "b"), (2, "b"), (2, None)),
    )
    landing.run(spark, states.start_batch_health)
    health_rows = sorted(states.read_health(spark, landing.output).collect())
    assert [(row.line_count, row.replayed_lines) for row in health_rows] == [
        (7, 0),
        (8, 6),
        (2, 2),
    ]


def test_replay_detection_uses_one_shuffle_and_truncated_digests(spark):
    rows = [(0, 1), (0, 1), (1, 1), (None, 1), (0, None)]
    counts_schema = ", ".join(f"{name} int" for name in states._LINE_COUNT_COLUMNS[:-1])
    occurrences_df = spark.createDataFrame(
        [(bytes(32), batch_start, *[count] * 5) for batch_start, count in rows],
        f"digest binary, batch_start int, {counts_schema}",
    )
    result_df = states._with_replay_counts(occurrences_df)
    assert (
        result_df._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    )
    assert_rows_equal(
        result_df.select("batch_start", "replayed_lines"), [(0, 0), (1, 1), (None, 0)]
    )
    assert {len(row.digest) for row in result_df.collect()} == {16}


def test_all_closed_days_are_written_at_end_of_input(spark, sample_dir, tmp_path):
    source = get_table_source(sample_dir, "province_lines")
    output_dir = str(tmp_path)
    files_per_run = []
    for _ in range(2):
        cutoff.start_closing_peaks(spark, source, output_dir, once=True).wait()
        files_per_run.append(set(tmp_path.glob("result/*/part-*")))
    assert files_per_run[0] == files_per_run[1]
    closed_days_sql = f"""
        SELECT day, region, province, total FROM ({cutoff_sql.PROVINCE_PEAK_LATE_CUTOFF})
        WHERE closed AND total IS NOT NULL"""
    assert_matches_sql(
        spark.read.parquet(f"{output_dir}/result").drop("commit"),
        sample_dir,
        closed_days_sql,
    )


def test_day_flushed_on_idle_input_is_never_updated(spark, tmp_path):
    def make_report(second, day, province, total):
        return second, make_province_line(f"2020-03-{day:02}", "R", province, total)

    landing = LandingDirectory(tmp_path, "province_lines")
    landing.add(
        make_received_rows(
            make_report(0, 1, "first", 1), make_report(0, 9, "closes day 1", 1)
        )
    )
    job = cutoff.start_closing_peaks(spark, landing.source, landing.output, seconds=1)
    wait_thread = Thread(target=job.wait)
    deadline = time.monotonic() + 120
    wait_thread.start()
    while (
        not any(tmp_path.glob("output/result/*end/_SUCCESS"))
        and time.monotonic() < deadline
    ):
        time.sleep(0.2)
    job.stop()
    wait_thread.join()
    landing.add(make_received_rows(make_report(0.5, 1, "same batch", 2)))
    landing.run(spark, cutoff.start_closing_peaks, seconds=1)

    assert_rows_equal(
        spark.read.parquet(f"{landing.output}/result").select("province"), [("first",)]
    )
    assert_rows_equal(
        spark.read.parquet(f"{landing.output}/late").select("province"),
        [("same batch",)],
    )


def test_restart_rejects_parameters_incompatible_with_stored_state(spark, tmp_path):
    landing = LandingDirectory(tmp_path, "posts")
    landing.add([post("Alba", "2020-03-08 01:00:00")])
    landing.run(spark, posts.start_bursts)
    with pytest.raises(FileExistsError, match="not the output of bursts-60s"):
        landing.run(spark, posts.start_bursts, max_pause=60)


def test_closed_day_is_written_once_and_late_lines_are_quarantined(spark, tmp_path):
    def make_report(second, day, province, total):
        return second, make_province_line(f"2020-03-{day:02}", "R", province, total)

    landing = LandingDirectory(tmp_path, "province_lines")
    landing.add(
        make_received_rows(
            make_report(0, 1, "first", 1), make_report(0, 9, "closes day 1", 1)
        ),
        make_received_rows(
            make_report(4, 1, "same batch", 2), make_report(5, 2, "just in time", 1)
        ),
    )
    landing.run(spark, cutoff.start_closing_peaks)
    initial_mtimes = {
        file: file.stat().st_mtime for file in tmp_path.glob("output/result/*/part-*")
    }
    landing.add(make_received_rows(make_report(10, 1, "late", 99)))
    landing.run(spark, cutoff.start_closing_peaks)

    assert all(file.stat().st_mtime == mtime for file, mtime in initial_mtimes.items())
    closed_days_df = spark.read.parquet(f"{landing.output}/result").drop("commit")
    assert_rows_equal(closed_days_df, [(date(2020, 3, 1), "R", "same batch", 2)])
    assert_rows_equal(
        spark.read.parquet(f"{landing.output}/late").select("province"), [("late",)]
    )


def test_correction_in_later_text_file_changes_peak_region(spark, tmp_path):
    source = Source(str(tmp_path / "landing"))
    output_dir = str(tmp_path / "output")
    deliveries = [
        ("b.csv", [("B", 2), ("A", 0), ("A", 3)], "A"),
        ("a.csv", [("A", 1)], "B"),
    ]
    for name, icu_counts, expected_region in deliveries:
        lines = [
            make_hospital_line("2020-03-01", region, icu, 4)
            for region, icu in icu_counts
        ]
        write_lines(tmp_path / "landing" / name, lines)
        hospitals.start_running_icu_peaks(spark, source, output_dir, once=True).wait()
        peaks_df = hospitals.peak_table(spark, output_dir).read()
        assert_rows_equal(peaks_df.select("region", "regions"), [(expected_region, 2)])


def test_late_post_merges_two_bursts(spark, tmp_path):
    def make_timestamp(hour, minute, second=0):
        return datetime(2020, 3, 8, hour, minute, second)

    def make_posts(*timestamps):
        return [post("Alba", str(ts)) for ts in timestamps]

    landing = LandingDirectory(tmp_path, "posts")
    first_ts = make_timestamp(1, 50)
    second_ts = make_timestamp(2, 10)
    third_ts = make_timestamp(2, 20, 1)
    landing.add(make_posts(first_ts, second_ts, third_ts) * 5)
    landing.run(spark, posts.start_bursts)
    bursts_df = posts.read_bursts(spark, landing.output)
    assert_rows_equal(
        bursts_df, [("Alba", ts, ts, 5) for ts in (first_ts, second_ts, third_ts)]
    )

    landing.add(make_posts(make_timestamp(2, 0)))
    landing.run(spark, posts.start_bursts)
    bursts_df = posts.read_bursts(spark, landing.output)
    assert_rows_equal(
        bursts_df, [("Alba", first_ts, second_ts, 11), ("Alba", third_ts, third_ts, 5)]
    )
