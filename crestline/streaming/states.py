"""Streaming jobs for the state feed, whose producer replays its file in a loop."""

import time
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    current_timestamp,
    greatest,
    lit,
    max_by,
    sha2,
    struct,
    substring,
    trim,
    unhex,
    when,
)

from crestline.concurrency import meanwhile
from crestline.functions.dates import time_bucket_index
from crestline.operators.ordering import fits_one_task
from crestline.operators.peaks import sum_per_group
from crestline.operators.rejects import REJECT_COLUMN, split_rejects
from crestline.plans.states import (
    BATCH_SECONDS,
    compute_monthly_sums,
    summarize_states,
    with_cross_state_increase,
)
from crestline.sinks.current_documents import NUM_BUCKETS, CurrentDocuments
from crestline.sinks.document_store import DocumentStore
from crestline.sinks.documents import append_once, write_batches
from crestline.sinks.keyed_table import KeyedTable
from crestline.sinks.output import OutputLayout, read_or_empty
from crestline.sources import feeds
from crestline.sources.layout import Field
from crestline.sources.lines import stream_received_lines
from crestline.sources.location import Source
from crestline.storage import materialize, materialize_with_metrics
from crestline.streaming.batches import BatchPartStore, Reduced, with_batch_start
from crestline.streaming.runner import StreamJob, replay_table

_SUMS_SCHEMA = "state string, month string, hospitalized bigint"
_INCREASES_SCHEMA = "batch_start timestamp_ntz, state string, monthly_increase bigint"
_RUNNING_INCREASES_SCHEMA = (
    "state string, month string, monthly_increase bigint, increase_across bigint"
)
_REPORTS_SCHEMA = "state string, day date, positive bigint, tests bigint, patients bigint, hospitalized bigint"
_SUMMARIES_SCHEMA = (
    "state string, month string, monthly_increase bigint, first_sum bigint, last_sum bigint,"
    " inner_step bigint"
)
_LATENCY_SCHEMA = "batch_start timestamp_ntz, documents bigint, waited_seconds double, delay_seconds double"
_LINE_COUNT_COLUMNS = (
    "line_count valid_lines unfilled_lines bad_lines short_lines replayed_lines".split()
)
_HEALTH_SCHEMA = f"batch_start timestamp_ntz, {' bigint, '.join(_LINE_COUNT_COLUMNS)} bigint, skipped boolean"

# Digests are incompressible, and 128 bits are enough to distinguish the lines within a batch.
_BATCH_DIGEST_BYTES = 16


def start_state_increases(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    seconds: int = BATCH_SECONDS,
    once: bool = False,
    store: DocumentStore | None = None,
    report_pace: bool = False,
) -> StreamJob:
    """Write one document per batch and state with its largest increase in monthly hospitalizations.

    A state's first month is compared with the previous state's last month. Many states leave the
    count empty, so only blank or truncated lines are quarantined. A batch with no valid lines
    writes nothing.

    Live lines are assigned to batches by arrival time rather than processing time, so a slow
    trigger delays batches but never merges them. ``report_pace`` logs this latency to the ``pace``
    folder; see :func:`read_batch_latency`.
    """
    lines = feeds.STATES_RAW.mark(stream_received_lines(spark, source, by_arrival=True))
    counts = (
        with_batch_start(lines, seconds)
        .filter(
            col(REJECT_COLUMN).isNull()
            | col(REJECT_COLUMN)["reason"].isin("blank", "short")
        )
        .select("batch_start", "state", "month", "hospitalized", REJECT_COLUMN)
    )
    job = StreamJob(spark, f"state-increases-{seconds}s", output, seconds, once)
    part_store = BatchPartStore(job.folders)
    job_started_at = time.time()

    def publish(micro_batch: DataFrame, commit: int) -> None:
        triggered_at = time.time()
        reduced = Reduced.of(_compute_batch_sums(micro_batch, REJECT_COLUMN))
        with (
            job.setting_aside(reduced.rejects, commit),
            part_store.completing(
                split_rejects(reduced.rows).usable, reduced, commit, _compute_batch_sums
            ) as sums,
        ):
            documents = _compute_batch_increases(sums)
            write_batches(documents, job.folders.result, "json")
            if store:
                store.put(documents, ["batch_start", "state"])
        if report_pace:
            due_at = greatest(
                time_bucket_index(col("batch_start"), 1) + seconds, lit(job_started_at)
            )
            write_batches(
                _compute_batch_latency(sums.rows, due_at, triggered_at),
                job.folders.folder("pace"),
            )

    return job.on_trigger(counts, publish)


def read_batch_latency(spark: SparkSession, output: str) -> DataFrame:
    """Read the document count, scheduling delay and total delay of each batch that wrote output.

    Delays are measured from the end of the batch interval or the job start, whichever is later.
    """
    return read_or_empty(spark, OutputLayout(output).folder("pace"), _LATENCY_SCHEMA)


def read_increases(spark: SparkSession, output: str) -> DataFrame:
    """Read the documents written by :func:`start_state_increases`."""
    return read_or_empty(spark, OutputLayout(output).result, _INCREASES_SCHEMA, "json")


def start_running_increases(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    seconds: int = BATCH_SECONDS,
    once: bool = False,
    buckets: int = NUM_BUCKETS,
) -> StreamJob:
    """Maintain one document per state with its largest monthly increases across the entire stream.

    Spark maintains the sums and emits those that changed. Each trigger recomputes summaries only
    for the changed states. It writes their documents and those of their successors, whose first
    increase depends on the previous state's last sum. Output is split into ``buckets`` folders.
    """
    totals = compute_monthly_sums(
        feeds.STATES_RAW.parse(stream_received_lines(spark, source))
    )
    job = StreamJob(spark, f"running-increases-{buckets}b", output, seconds, once)
    sums_table = KeyedTable(
        spark, job.folders.state("sums"), _SUMS_SCHEMA, ["state", "month"]
    )
    summaries_table = KeyedTable(
        spark, job.folders.state("outlines"), _SUMMARIES_SCHEMA, ["state"]
    )
    documents = CurrentDocuments(
        spark, job.folders, _RUNNING_INCREASES_SCHEMA, "state", buckets
    )

    def publish(micro_batch: DataFrame, commit: int) -> None:
        updated_sums = materialize(micro_batch)
        with meanwhile(sums_table.upsert, updated_sums, commit):
            existing_sums = sums_table.lookup(
                updated_sums.select("state"), before=commit
            )
            updated_summaries = summarize_states(
                _upsert_rows(existing_sums, updated_sums, "state", "month")
            )
            all_summaries = _upsert_rows(
                summaries_table.read(before=commit), updated_summaries, "state"
            )
            all_summaries, metrics = materialize_with_metrics(
                all_summaries, count=count("*")
            )
            increases = with_cross_state_increase(all_summaries, count=metrics["count"])
            with meanwhile(
                summaries_table.upsert, all_summaries.filter("is_new"), commit
            ):
                affected_states = increases.filter("is_new OR before.is_new")
                columns = ["state", "month", "monthly_increase", "increase_across"]
                documents.put(affected_states.select(*columns), commit)

    return job.on_trigger(totals, publish, "update")


def read_running_increases(spark: SparkSession, output: str) -> DataFrame:
    """Read the documents maintained by :func:`start_running_increases`."""
    return read_or_empty(
        spark, OutputLayout(output).result, _RUNNING_INCREASES_SCHEMA, "json"
    )


def start_state_load(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    seconds: int = BATCH_SECONDS,
    once: bool = False,
) -> StreamJob:
    """Append state reports to a typed table, dropping duplicates however late they arrive.

    Deduplication uses an aggregation because streaming ``dropDuplicates`` would shuffle every copy
    of a report to one task. A report is new if its first and last trigger timestamps are equal.
    """
    lines = stream_received_lines(spark, source)
    job = StreamJob(spark, "state-load", output, seconds, once)
    job.quarantine(feeds.STATE_REPORTS.rejects(lines))
    distinct_reports = (
        feeds.STATE_REPORTS.parse(lines)
        .withColumn("trigger", current_timestamp())
        .groupBy(*(field.name for field in feeds.STATE_REPORTS.fields))
        .agg((F.min("trigger") == F.max("trigger")).alias("is_new"))
    )

    def publish(reports: DataFrame, commit: int) -> None:
        append_once(reports.filter("is_new").drop("is_new"), job.folders.result, commit)

    return job.on_trigger(distinct_reports, publish, "update")


def read_reports(spark: SparkSession, output: str) -> DataFrame:
    """Read the table written by :func:`start_state_load`."""
    return read_or_empty(spark, OutputLayout(output).result, _REPORTS_SCHEMA)


def start_batch_health(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    seconds: int = BATCH_SECONDS,
    once: bool = False,
) -> StreamJob:
    """Log per-batch counts of valid lines, dropped lines and lines replayed from earlier batches.

    Spark's state store tracks the first batch of each distinct line, keyed by digest, so the cost
    of a trigger does not grow with the stream's history. An out-of-order line counts toward its
    own batch, but duplicates that were already logged are not reclassified as replays.
    """
    lines = with_batch_start(stream_received_lines(spark, source), seconds)
    lines = lines.withColumn("digest", unhex(sha2("raw_line", 256)))
    first_seen = lines.groupBy("digest").agg(F.min("batch_start").alias("batch_start"))
    job = StreamJob(spark, f"batch-health-{seconds}s", output, seconds, once)
    part_store = BatchPartStore(job.folders)

    def publish(micro_batch: DataFrame, commit: int) -> None:
        reduced = Reduced.of(_sum_line_counts(_with_replay_counts(micro_batch)))
        with part_store.completing(
            reduced.rows, reduced, commit, _sum_line_counts
        ) as totals:
            health = totals.rows.withColumn("skipped", col("valid_lines") == 0)
            write_batches(health, job.folders.result)

    occurrences = _classify_lines(lines).unionByName(
        first_seen, allowMissingColumns=True
    )
    return job.on_trigger(occurrences, publish, "update")


def read_health(spark: SparkSession, output: str) -> DataFrame:
    """Read the per-batch metrics written by :func:`start_batch_health`."""
    return read_or_empty(spark, OutputLayout(output).result, _HEALTH_SCHEMA)


def state_peak_increase_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's largest increase in monthly hospitalizations per one-second batch."""
    return read_increases(spark, _replay(start_state_increases, spark, data_dir))


def state_live_pace_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the document count and latency of each one-second batch of the state increases job."""
    start_job = partial(start_state_increases, report_pace=True)
    return read_batch_latency(spark, _replay(start_job, spark, data_dir))


def running_state_increase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's largest increase in monthly hospitalizations across the entire stream."""
    return read_running_increases(
        spark, _replay(start_running_increases, spark, data_dir)
    )


def state_replay_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the looping state stream into a typed table of deduplicated reports."""
    return read_reports(spark, _replay(start_state_load, spark, data_dir))


def state_batch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid, dropped (by reason) and replayed lines in each batch of the state stream."""
    return read_health(spark, _replay(start_batch_health, spark, data_dir))


_replay = partial(replay_table, table="state_lines")


def _compute_batch_sums(counts: DataFrame, *within: str) -> DataFrame:
    return compute_monthly_sums(counts, "batch_start", *within)


def _compute_batch_increases(sums: Reduced) -> DataFrame:
    # Live batches are small, and a shuffle would take longer than the batch interval.
    df = sums.rows.coalesce(1) if fits_one_task(sums.count) else sums.rows
    summaries = summarize_states(df, "batch_start")
    return with_cross_state_increase(summaries, "batch_start", count=sums.count).select(
        "batch_start", "state", col("increase_across").alias("monthly_increase")
    )


def _compute_batch_latency(
    sums: DataFrame, due_at: Column, triggered_at: float
) -> DataFrame:
    def compute_delay(timestamp: float) -> Column:
        return F.round(greatest(timestamp - due_at, lit(0.0)), 3)

    batches = sums.groupBy("batch_start").agg(
        count_distinct("state").alias("documents")
    )
    return batches.withColumns(
        {
            "waited_seconds": compute_delay(triggered_at),
            "delay_seconds": compute_delay(time.time()),
        }
    )


def _upsert_rows(existing: DataFrame, updates: DataFrame, *keys: str) -> DataFrame:
    """Upsert ``updates`` into ``existing`` by key, flagging the upserted rows with ``is_new``."""
    flagged_updates = updates.withColumn("is_new", lit(True))
    combined = existing.withColumn("is_new", lit(False)).unionByName(flagged_updates)
    latest_row = max_by(struct(*combined.columns), "is_new").alias("newest")
    return combined.groupBy(*keys).agg(latest_row).select("newest.*")


def _classify_lines(lines: DataFrame) -> DataFrame:
    """Return each line's batch and digest, with a 0/1 indicator column per line category."""
    count_text = col("count_text")
    is_valid = col("hospitalized").isNotNull()
    layout = feeds.STATES_RAW.adding(
        Field("count_text", feeds.HOSPITALIZED.position, trim)
    )
    conditions = {
        "line_count": lit(True),
        "valid_lines": is_valid,
        "unfilled_lines": count_text == "",
        "bad_lines": (count_text != "") & ~is_valid,
        "short_lines": count_text.isNull(),
    }
    indicators = (
        when(condition, 1).otherwise(0).alias(name)
        for name, condition in conditions.items()
    )
    return layout.inspect(lines).select("batch_start", "digest", *indicators)


def _with_replay_counts(occurrences: DataFrame) -> DataFrame:
    """Count the occurrences of a line outside its first batch as replays.

    Each line in a trigger has a first-batch marker row with null counts; unmarked groups are replays.
    """
    flagged = occurrences.withColumns(
        {
            "digest": substring("digest", 1, _BATCH_DIGEST_BYTES),
            "firsts": col("line_count").isNull().cast("int"),
        }
    )
    is_replay = (col("firsts") == 0) & col("batch_start").isNotNull()
    replay_count = when(is_replay, col("line_count")).otherwise(0)
    return (
        sum_per_group(
            flagged, ["digest", "batch_start"], "firsts", *_LINE_COUNT_COLUMNS[:-1]
        )
        .withColumn("replayed_lines", replay_count)
        .filter(col("line_count").isNotNull())
    )


def _sum_line_counts(counts: DataFrame) -> DataFrame:
    return sum_per_group(counts, ["batch_start"], *_LINE_COUNT_COLUMNS)
