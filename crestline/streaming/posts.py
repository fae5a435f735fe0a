"""Streaming jobs for posts. Every post is counted by event time, however late it arrives.

For the peak jobs, Spark keeps the counts as state and emits those updated by each trigger. Counts
only increase, so a location's peak is the maximum of its stored peak and the updated counts.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from crestline.operators.peaks import peak_per_group
from crestline.plans.posts import (
    find_busiest_hours,
    busiest_periods,
    count_daily_posts,
    joined_runs,
    sessionize_posts,
    count_posts_by_sliding_hour,
)
from crestline.sinks.current_documents import NUM_BUCKETS, CurrentDocuments
from crestline.sinks.keyed_table import KeyedTable
from crestline.sinks.output import OutputLayout, read_or_empty
from crestline.sources.location import Source
from crestline.sources.posts import stream_posts, parse_post_times
from crestline.storage import materialize
from crestline.streaming.runner import StreamJob, replay_table

TRIGGER_SECONDS = 60
SESSION_GAP_SECONDS = 600
MIN_BURST_POSTS = 5

_PEAK_DAYS_SCHEMA = "location string, day date, post_count bigint"
_PEAK_HOURS_SCHEMA = "location string, window_start timestamp_ntz, post_count bigint"
_SESSIONS_SCHEMA = "location string, first_post timestamp_ntz, last_post timestamp_ntz, post_count bigint"


def start_peak_days(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    seconds: int = TRIGGER_SECONDS,
    once: bool = False,
    buckets: int = NUM_BUCKETS,
) -> StreamJob:
    """Maintain one document per location with its busiest day so far, in ``buckets`` directories."""
    counts = count_daily_posts(parse_post_times(stream_posts(spark, source)))
    job = StreamJob(spark, f"peak-days-{buckets}b", output, seconds, once)
    documents = CurrentDocuments(
        spark, job.folders, _PEAK_DAYS_SCHEMA, "location", buckets
    )

    def process_trigger(updated_counts: DataFrame, commit: int) -> None:
        _upsert_higher_peaks(documents, busiest_periods(updated_counts), "day", commit)

    return job.on_trigger(counts, process_trigger, "update")


def read_peak_days(spark: SparkSession, output: str) -> DataFrame:
    """Read the documents written by :func:`start_peak_days`."""
    return read_or_empty(spark, OutputLayout(output).result, _PEAK_DAYS_SCHEMA, "json")


def start_peak_hours(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    seconds: int = TRIGGER_SECONDS,
    once: bool = False,
    buckets: int = NUM_BUCKETS,
) -> StreamJob:
    """Track each location's busiest hour, using one-hour windows that slide by 15 minutes."""
    counts = count_posts_by_sliding_hour(parse_post_times(stream_posts(spark, source)))
    job = StreamJob(spark, f"peak-hours-{buckets}b", output, seconds, once)
    documents = CurrentDocuments(
        spark, job.folders, _PEAK_HOURS_SCHEMA, "location", buckets
    )

    def process_trigger(updated_counts: DataFrame, commit: int) -> None:
        _upsert_higher_peaks(
            documents, find_busiest_hours(updated_counts), "window_start", commit
        )

    return job.on_trigger(counts, process_trigger, "update")


def read_peak_hours(spark: SparkSession, output: str) -> DataFrame:
    """Read the documents written by :func:`start_peak_hours`."""
    return read_or_empty(spark, OutputLayout(output).result, _PEAK_HOURS_SCHEMA, "json")


def start_bursts(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    seconds: int = TRIGGER_SECONDS,
    once: bool = False,
    max_pause: int = SESSION_GAP_SECONDS,
) -> StreamJob:
    """Sessionize posts by location, allowing gaps of up to ``max_pause`` seconds.

    Each trigger upserts the sessions in its own posts, and the table merges those within the gap.
    A late post can therefore merge two sessions or turn a short session into a burst.
    """
    table = _get_session_table(spark, output, max_pause)

    def process_trigger(posts: DataFrame, commit: int) -> None:
        table.upsert(sessionize_posts(posts, max_pause), commit)

    posts_with_location = parse_post_times(stream_posts(spark, source)).filter(
        col("location").isNotNull()
    )
    job = StreamJob(spark, f"bursts-{max_pause}s", output, seconds, once)
    return job.on_trigger(
        posts_with_location.select("location", "time"), process_trigger
    )


def read_bursts(
    spark: SparkSession,
    output: str,
    *,
    max_pause: int = SESSION_GAP_SECONDS,
    min_posts: int = MIN_BURST_POSTS,
) -> DataFrame:
    """Read sessions with at least ``min_posts`` posts. ``max_pause`` must match :func:`start_bursts`."""
    return (
        _get_session_table(spark, output, max_pause)
        .read()
        .filter(col("post_count") >= min_posts)
    )


def running_location_peak_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's busiest calendar day over the whole post stream."""
    return read_peak_days(spark, _replay(start_peak_days, spark, data_dir))


def location_peak_window_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's busiest hour in the post stream, over windows that slide by 15 minutes."""
    return read_peak_hours(spark, _replay(start_peak_hours, spark, data_dir))


def location_post_bursts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sessions of at least five posts from one location with no gap over ten minutes."""
    return read_bursts(spark, _replay(start_bursts, spark, data_dir))


_replay = partial(replay_table, table="posts")


def _upsert_higher_peaks(
    documents: CurrentDocuments, candidates: DataFrame, period_column: str, commit: int
) -> None:
    """Upsert the ``candidates`` (one per location) that outrank the location's stored peak."""
    candidates = materialize(candidates.withColumn("is_new", lit(True)))
    stored_peaks = documents.lookup(candidates, before=commit).withColumn(
        "is_new", lit(False)
    )
    combined = candidates.unionByName(stored_peaks)
    peaks = peak_per_group(
        combined, ["location"], period_column, "post_count", carry=["is_new"]
    )
    documents.put(peaks.filter("is_new").drop("is_new"), commit)


def _get_session_table(spark: SparkSession, output: str, max_pause: int) -> KeyedTable:
    merge_sessions = partial(joined_runs, max_pause=max_pause)
    return KeyedTable(
        spark,
        OutputLayout(output).result,
        _SESSIONS_SCHEMA,
        ["location", "first_post"],
        merge=merge_sessions,
    )
