"""Streaming jobs for the province feed."""

from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    collect_list,
    lag,
    lit,
    rtrim,
    sort_array,
    when,
)

from crestline.concurrency import meanwhile
from crestline.functions.fields import split_filled_fields
from crestline.operators.peaks import peak_struct, peak_per_group, sum_per_group
from crestline.operators.rejects import (
    HEADER_REASON,
    REJECT_COLUMN,
    reduce_and_split_rejects,
)
from crestline.plans.provinces import BATCH_SECONDS, REGION_DAY_KEYS, leading_provinces
from crestline.sinks.document_store import DocumentStore
from crestline.sinks.documents import (
    nest_documents,
    read_batch_entries,
    write_batch_documents,
    write_batches,
)
from crestline.sinks.keyed_table import KeyedTable
from crestline.sinks.output import OutputLayout, read_or_empty
from crestline.sources import feeds
from crestline.sources.lines import is_replay_source, read_header, stream_received_lines
from crestline.sources.location import Source
from crestline.sources.tables import RECEIVED_LINES_SCHEMA, read_batch
from crestline.streaming.batches import (
    BatchPartStore,
    OpenBatchState,
    Reduced,
    get_latest_batch_start,
    with_batch_start,
)
from crestline.streaming.runner import StreamJob, replay_table

_ENTRY_COLUMNS = ["day", "region", "province", "total"]
_PEAKS_SCHEMA = "day string, region string, province string, total bigint"
_BATCH_STATS_SCHEMA = (
    "batch_start timestamp_ntz, header array<string>, header_lines bigint, valid_lines bigint,"
    " bad_lines bigint"
)
_LINE_COUNT_COLUMNS = ["header_lines", "valid_lines", "bad_lines"]
_CHANGES_SCHEMA = (
    f"batch_start timestamp_ntz, {_PEAKS_SCHEMA}, old_province string, old_total bigint"
)
_REPORTS_SCHEMA = (
    "line_id bigint, received_at timestamp_ntz, day date, region string, province string,"
    " latitude double, longitude double, total bigint"
)


def start_province_peaks(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    seconds: int = BATCH_SECONDS,
    once: bool = False,
    store: DocumentStore | None = None,
    store_parts: int = 1,
) -> StreamJob:
    """Write one document per batch listing the top province for each day and region.

    Batches are independent, and their lines may arrive in any order. A batch with no valid lines
    produces an empty list. Each batch is written to ``store`` as ``store_parts`` documents.
    """
    flagged_lines = feeds.PROVINCES_RAW.mark(stream_received_lines(spark, source))
    job = StreamJob(spark, f"province-peaks-{seconds}s", output, seconds, once)
    publish = partial(_publish_peaks, job, store, store_parts, None)
    return job.on_trigger(_build_entries_with_counts(flagged_lines, seconds), publish)


def start_own_header_peaks(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    header_file: str | None = None,
    seconds: int = BATCH_SECONDS,
    once: bool = False,
    store: DocumentStore | None = None,
    store_parts: int = 1,
) -> StreamJob:
    """Run the province peaks job with the feed's own header and record per-batch line counts.

    The header is the first line of ``header_file``, regardless of its content, and defaults to the
    first line of a replayed table. Lines that match it, ignoring trailing empty fields, are dropped
    without being quarantined. Header, valid and invalid line counts go to the ``accounts`` folder.
    """
    header = lit(_read_first_line(spark, source, header_file).rstrip(","))
    line = col("raw_line")
    is_header = line.startswith(header) & (rtrim(line, lit(",")) == header)
    layout = replace(feeds.PROVINCES_RAW, header=None)
    flagged_lines = layout.mark(
        stream_received_lines(spark, source), when(is_header, HEADER_REASON)
    )
    job = StreamJob(spark, f"own-header-peaks-{seconds}s", output, seconds, once)
    publish = partial(
        _publish_peaks, job, store, store_parts, split_filled_fields(header)
    )
    return job.on_trigger(_build_entries_with_counts(flagged_lines, seconds), publish)


def read_entries(spark: SparkSession, output: str) -> DataFrame:
    """Read the documents written by either per-batch peaks job, one row per entry."""
    entries = read_batch_entries(spark, OutputLayout(output).result).filter(
        col("entry").isNotNull()
    )
    return entries.select(
        "batch_start",
        *(col("entry")[index].alias(name) for index, name in enumerate(_ENTRY_COLUMNS)),
    )


def read_documents(spark: SparkSession, output: str) -> DataFrame:
    """Read one row per batch document. Use :func:`read_entries` to avoid the 2 GB row limit."""
    batches = read_batch_entries(spark, OutputLayout(output).result).groupBy(
        "batch_start"
    )
    return batches.agg(sort_array(collect_list("entry")).alias("content"))


def read_accounts(spark: SparkSession, output: str) -> DataFrame:
    """Read the per-batch line counts written by :func:`start_own_header_peaks`."""
    return read_or_empty(
        spark, OutputLayout(output).folder("accounts"), _BATCH_STATS_SCHEMA
    )


def start_province_load(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    seconds: int = BATCH_SECONDS,
    once: bool = False,
) -> StreamJob:
    """Append each valid province line to a typed table exactly once."""
    lines = stream_received_lines(spark, source)
    job = StreamJob(spark, "province-load", output, seconds, once)
    job.quarantine(feeds.PROVINCE_TOTALS.rejects(lines))
    return job.append(feeds.PROVINCE_REPORTS.parse(lines).drop("raw_line"), "result")


def read_reports(spark: SparkSession, output: str) -> DataFrame:
    """Read the output of :func:`start_province_load`. ``line_id`` is null for text file sources."""
    return read_or_empty(spark, OutputLayout(output).result, _REPORTS_SCHEMA)


def start_running_peaks(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    seconds: int = BATCH_SECONDS,
    once: bool = False,
) -> StreamJob:
    """Maintain a table of the top province per day and region across the entire stream."""
    lines = stream_received_lines(spark, source)
    job = StreamJob(spark, "running-peaks", output, seconds, once)
    job.quarantine(feeds.PROVINCES_RAW.rejects(lines))
    peaks = leading_provinces(feeds.PROVINCES_RAW.parse(lines))
    return job.on_trigger(peaks, peak_table(spark, output).upsert, "update")


def peak_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the keyed table maintained by :func:`start_running_peaks`."""
    return KeyedTable(
        spark, OutputLayout(output).result, _PEAKS_SCHEMA, REGION_DAY_KEYS
    )


def start_leader_changelog(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    seconds: int = BATCH_SECONDS,
    once: bool = False,
) -> StreamJob:
    """Log a change whenever a batch inserts or updates the running peak for a day and region.

    The changelog is never rewritten, so late lines for closed batches are quarantined.
    """
    lines = stream_received_lines(spark, source)
    job = StreamJob(spark, f"leader-changelog-{seconds}s", output, seconds, once)
    open_batch = OpenBatchState(spark, job.folders, _PEAKS_SCHEMA)
    finalized_table = KeyedTable(
        spark,
        job.folders.state("peaks"),
        _PEAKS_SCHEMA,
        REGION_DAY_KEYS,
        merge=leading_provinces,
    )

    def publish(micro_batch: DataFrame, commit: int) -> None:
        flagged_lines = feeds.PROVINCES_RAW.mark(
            micro_batch, open_batch.left_behind(commit)
        )
        entries = with_batch_start(flagged_lines, seconds).select(
            "batch_start", *_ENTRY_COLUMNS, REJECT_COLUMN
        )
        peaks, rejects = reduce_and_split_rejects(
            open_batch.completing(entries, commit), _find_batch_peaks
        )
        previous_peaks = finalized_table.lookup(
            peaks.select(*REGION_DAY_KEYS), before=commit
        )
        closed_batch_peaks = peaks.filter(
            col("batch_start") < get_latest_batch_start(peaks)
        )
        with (
            open_batch.carrying(peaks, commit),
            job.setting_aside(rejects, commit),
            meanwhile(
                finalized_table.upsert, leading_provinces(closed_batch_peaks), commit
            ),
        ):
            write_batches(_find_peak_changes(previous_peaks, peaks), job.folders.result)

    return job.on_trigger(lines, publish)


def read_changelog(spark: SparkSession, output: str) -> DataFrame:
    """Read the changelog written by :func:`start_leader_changelog`."""
    return read_or_empty(spark, OutputLayout(output).result, _CHANGES_SCHEMA)


def province_daily_peak_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the province with the most total cases per five-second batch, day and region."""
    return read_entries(spark, _replay(start_province_peaks, spark, data_dir))


def province_batch_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch's province peaks as one nested document, read back from storage."""
    return read_documents(spark, _replay(start_province_peaks, spark, data_dir))


def province_own_header_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count header, valid and invalid lines per batch, using the feed's first line as the header."""
    return read_accounts(spark, _replay(start_own_header_peaks, spark, data_dir))


def province_feed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the province stream into a typed table, writing each valid line exactly once."""
    return read_reports(spark, _replay(start_province_load, spark, data_dir))


def running_province_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top province per day and region across the entire stream, including late data."""
    return peak_table(spark, _replay(start_running_peaks, spark, data_dir)).read()


def province_leader_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch's changes to the running province peaks, with their previous values."""
    return read_changelog(spark, _replay(start_leader_changelog, spark, data_dir))


_replay = partial(replay_table, table="province_lines")


def _read_first_line(
    spark: SparkSession, source: Source, header_file: str | None
) -> str:
    if header_file:
        return ",".join(read_header(spark, header_file))
    if not is_replay_source(source):
        raise ValueError(
            "Live lines have no first line: name the feed's file as header_file."
        )
    lines = read_batch(spark, source, RECEIVED_LINES_SCHEMA)
    first_row = lines.orderBy("line_id").first()
    return first_row.raw_line if first_row else ""


def _build_entries_with_counts(flagged_lines: DataFrame, seconds: int) -> DataFrame:
    """Build entries with line counts. Rejects are kept as nulls so every batch gets a document."""
    is_valid = col(REJECT_COLUMN).isNull()
    is_header = col(REJECT_COLUMN)["reason"].eqNullSafe(HEADER_REASON)
    conditions = zip(
        _LINE_COUNT_COLUMNS, [is_header, is_valid, ~is_header & ~is_valid], strict=True
    )
    return with_batch_start(flagged_lines, seconds).select(
        "batch_start",
        *(when(is_valid, col(name)).alias(name) for name in _ENTRY_COLUMNS),
        *(condition.cast("bigint").alias(name) for name, condition in conditions),
        when(~is_header, col(REJECT_COLUMN)).alias(REJECT_COLUMN),
    )


def _find_peaks_with_counts(entries: DataFrame, *within: str) -> DataFrame:
    keys = [*REGION_DAY_KEYS, "batch_start", *within]
    counts = [F.sum(name).alias(name) for name in _LINE_COUNT_COLUMNS]
    return peak_per_group(entries, keys, "province", "total", also=counts)


def _publish_peaks(
    job: StreamJob,
    store: DocumentStore | None,
    store_parts: int,
    header: Column | None,
    entries: DataFrame,
    commit: int,
) -> None:
    reduced = Reduced.of(_find_peaks_with_counts(entries, REJECT_COLUMN))
    partial_peaks = reduced.rows.drop(REJECT_COLUMN)
    with (
        job.setting_aside(reduced.rejects, commit),
        BatchPartStore(job.folders).completing(
            partial_peaks, reduced, commit, _find_peaks_with_counts
        ) as merged,
    ):
        write_batch_documents(merged.rows, job.folders.result, _ENTRY_COLUMNS)
        if header is not None:
            line_counts = sum_per_group(
                merged.rows, ["batch_start"], *_LINE_COUNT_COLUMNS
            )
            write_batches(
                line_counts.withColumn("header", header), job.folders.folder("accounts")
            )
        if store:
            documents = nest_documents(
                merged.rows, "batch_start", _ENTRY_COLUMNS, store_parts
            )
            store.put(documents, key=["batch_start", "part"])


def _find_batch_peaks(entries: DataFrame, *within: str) -> DataFrame:
    return leading_provinces(entries, "batch_start", *within)


def _find_peak_changes(previous_peaks: DataFrame, batch_peaks: DataFrame) -> DataFrame:
    """Return the batch peaks that outrank both ``previous_peaks`` and those of earlier batches."""
    peaks = batch_peaks.unionByName(previous_peaks, allowMissingColumns=True)
    window = Window.partitionBy(*REGION_DAY_KEYS).orderBy(
        asc_nulls_first("batch_start")
    )
    return (
        peaks.withColumn("new", peak_struct(peaks, "province", "total").over(window))
        .withColumn("old", lag("new").over(window))
        .filter(col("batch_start").isNotNull() & ~col("new").eqNullSafe(col("old")))
        .select(
            "batch_start",
            *_ENTRY_COLUMNS,
            col("old.province").alias("old_province"),
            col("old.total").alias("old_total"),
        )
    )
