"""Running province peaks with a cutoff that finalizes each day and stores late lines separately.

A watermark would also bound the state, but Spark silently drops late rows and advances the
watermark once per trigger rather than once per batch. This job therefore tracks the cutoff
itself, in a calendar table of the first and latest batch in which each day was reported.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count_if, lit, unix_date

from crestline.concurrency import meanwhile
from crestline.operators.peaks import peak_per_group
from crestline.operators.rejects import split_rejects
from crestline.plans.provinces import BATCH_SECONDS, REGION_DAY_KEYS, leading_provinces
from crestline.sinks.documents import append_once, write_table
from crestline.sinks.keyed_table import KeyedTable
from crestline.sinks.output import OutputLayout, read_or_empty
from crestline.sources import feeds
from crestline.sources.lines import is_replay_source, stream_received_lines
from crestline.sources.location import Source
from crestline.storage import cached, exists, materialize
from crestline.streaming.batches import (
    get_latest_batch_start,
    out_of_order,
    with_batch_start,
)
from crestline.streaming.runner import StreamJob, replay_table

GRACE_DAYS = 7

_PEAKS_SCHEMA = "day date, region string, province string, total bigint"
_CALENDAR_SCHEMA = "day date, first_batch timestamp_ntz, batch_start timestamp_ntz, deadline timestamp_ntz"


def start_closing_peaks(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    seconds: int = BATCH_SECONDS,
    once: bool = False,
    grace_days: int = GRACE_DAYS,
    whole_batches: bool = True,
) -> StreamJob:
    """Write each day's province peaks once, when the day closes, and route late lines to ``late``.

    A day closes with the first batch that reports a day more than ``grace_days`` after it. Peaks
    for open days are kept as state. A closed day is written as soon as its batch ends: at the end
    of the trigger for a live source, or, in a replay, when a later batch arrives or the input ends
    or goes idle. If the input may pause mid-batch, disable ``whole_batches`` so that only a later
    batch ends the current one. Lines from batches older than the latest processed are rejected.
    """
    lines = stream_received_lines(spark, source)
    job = StreamJob(
        spark, f"closing-peaks-{seconds}s-{grace_days}d", output, seconds, once
    )
    calendar = _get_calendar_table(spark, job.folders)
    open_peaks = _get_open_peaks_table(spark, job.folders)

    def finalize_batch(commit: int) -> None:
        """Write the days closed by the latest batch of ``commit``, unless already written."""
        marker_path = _get_batch_end_marker_path(job.folders, commit)
        if commit >= 0 and not exists(spark, f"{marker_path}/_SUCCESS"):
            pending_peaks = open_peaks.read(before=commit + 1).filter(
                col("deadline").isNotNull()
            )
            write_table(pending_peaks.drop("deadline"), marker_path)

    def update_peaks(reports: DataFrame, commit: int) -> None:
        previous_calendar = calendar.read(before=commit)
        previous_peaks = open_peaks.read(before=commit)
        updated_calendar = materialize(
            _update_calendar(previous_calendar, reports, grace_days)
        )
        is_late = col("batch_start") > col("deadline")
        if exists(spark, _get_batch_end_marker_path(job.folders, commit - 1)):
            finalize_batch(commit - 1)
            previous_peaks = previous_peaks.filter(col("deadline").isNull())
            is_late |= col("deadline") <= get_latest_batch_start(previous_calendar)

        # The calendar has one row per date, so the broadcast stays small regardless of input volume.
        deadlines = broadcast(updated_calendar.select("day", "deadline"))
        joined_reports = reports.join(deadlines, "day")
        is_late = coalesce(is_late, lit(False))
        on_time = (
            joined_reports.filter(~is_late)
            .select(*previous_peaks.columns)
            .unionByName(previous_peaks)
        )
        with (
            meanwhile(calendar.replace, updated_calendar, commit),
            meanwhile(
                append_once,
                joined_reports.filter(is_late),
                job.folders.folder("late"),
                commit,
            ),
        ):
            peaks = materialize(leading_provinces(on_time).join(deadlines, "day"))

        # The latest batch may continue in the next trigger, so defer the days it closes until it ends.
        is_final = coalesce(
            col("deadline") < get_latest_batch_start(updated_calendar), lit(False)
        )
        with meanwhile(open_peaks.replace, peaks.filter(~is_final), commit):
            append_once(
                peaks.filter(is_final).drop("deadline"), job.folders.result, commit
            )

    def process_trigger(new_lines: DataFrame, commit: int) -> None:
        validated = feeds.PROVINCE_TOTALS.mark(
            new_lines, out_of_order(calendar.read(before=commit))
        )
        with cached(with_batch_start(validated, seconds).drop("raw_line")) as batched:
            reports, rejects = split_rejects(batched)
            with job.setting_aside(rejects, commit):
                update_peaks(reports, commit)
        if not is_replay_source(source):
            finalize_batch(commit)

    if whole_batches:
        job.at_rest(lambda: finalize_batch(open_peaks.next_commit() - 1))
    return job.on_trigger(lines, process_trigger)


def read_closing_peaks(spark: SparkSession, output: str) -> DataFrame:
    """Read the finalized and open peaks, each with its count of excluded ``late_lines``."""
    layout = OutputLayout(output)
    table = _get_open_peaks_table(spark, layout)
    unwritten_peaks = table.read()
    if exists(
        spark, f"{_get_batch_end_marker_path(layout, table.next_commit() - 1)}/_SUCCESS"
    ):
        unwritten_peaks = unwritten_peaks.filter(col("deadline").isNull())
    peaks = read_or_empty(spark, layout.result, _PEAKS_SCHEMA).union(
        unwritten_peaks.drop("deadline")
    )
    late_reports = read_or_empty(
        spark, layout.folder("late"), "day date, region string"
    )
    combined = peaks.unionByName(late_reports, allowMissingColumns=True)
    late_line_count = count_if(col("total").isNull()).alias("late_lines")
    is_closed = col("deadline").isNotNull().alias("closed")
    day_status = broadcast(
        _get_calendar_table(spark, layout).read().select("day", is_closed)
    )
    summary = peak_per_group(
        combined, REGION_DAY_KEYS, "province", "total", also=[late_line_count]
    )
    return summary.join(day_status, "day")


def province_peak_late_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running province peaks with a one-week lateness cutoff, including late line counts."""
    output = replay_table(start_closing_peaks, spark, data_dir, "province_lines")
    return read_closing_peaks(spark, output)


def _get_calendar_table(spark: SparkSession, layout: OutputLayout) -> KeyedTable:
    return KeyedTable(spark, layout.state("calendar"), _CALENDAR_SCHEMA, ["day"])


def _get_open_peaks_table(spark: SparkSession, layout: OutputLayout) -> KeyedTable:
    schema = f"{_PEAKS_SCHEMA}, deadline timestamp_ntz"
    return KeyedTable(spark, layout.state("open_peaks"), schema, REGION_DAY_KEYS)


def _get_batch_end_marker_path(layout: OutputLayout, commit: int) -> str:
    """Return the directory whose existence marks the end of the latest batch of ``commit``."""
    return f"{layout.result}/commit={commit}-end"


def _update_calendar(
    calendar: DataFrame, reports: DataFrame, grace_days: int
) -> DataFrame:
    """Merge ``reports`` into the calendar. A day's ``deadline`` is the start of its closing batch."""

    def aggregate_batch_ranges(df: DataFrame, first_batch_column: str) -> DataFrame:
        return df.groupBy("day").agg(
            F.min(first_batch_column).alias("first_batch"),
            F.max("batch_start").alias("batch_start"),
        )

    days = aggregate_batch_ranges(
        aggregate_batch_ranges(reports, "batch_start").union(calendar.drop("deadline")),
        "first_batch",
    )
    # The calendar has one row per date, so an unpartitioned window is safe.
    after_grace_window = Window.orderBy(-unix_date("day")).rangeBetween(
        Window.unboundedPreceding, -grace_days - 1
    )
    return days.withColumn("deadline", F.min("first_batch").over(after_grace_window))
