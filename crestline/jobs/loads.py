"""Jobs that load delivered files into tables and reject invalid input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, lit, xxhash64

from crestline.concurrency import meanwhile
from crestline.jobs.common import OnError, run_on_table, screened
from crestline.operators.skew import broadcast_if_small
from crestline.plans import audits
from crestline.plans.hospitals import with_icu_ratio
from crestline.sinks.documents import append_once, write_table
from crestline.sinks.keyed_table import KeyedTable
from crestline.sinks.output import OutputLayout
from crestline.sources import feeds
from crestline.sources.lines import assign_line_ids, read_delivered_lines
from crestline.sources.location import Source
from crestline.sources.posts import (
    parse_posts_linewise,
    read_exports,
    read_records,
    get_valid_posts,
    get_invalid_records,
)
from crestline.sources.tables import get_table_source
from crestline.storage import fresh_folder, materialize

_WORLD_COLUMNS = (
    "line_id day country province last_update confirmed deaths recovered".split()
)
_HOSPITAL_COLUMNS = "line_id day region in_ward icu hospitalized total_cases".split()
_FILE_VALIDATION_SCHEMA = (
    "file_name string, line_count bigint, bad_lines bigint, first_bad_line bigint,"
    " accepted boolean, fingerprint bigint"
)


class ChangedFileError(ValueError):
    """Raised when a file's contents have changed since it was published."""


def run_world_load(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    on_error: OnError = "quarantine",
) -> DataFrame:
    """Load the world files into a typed table, one row per valid line."""
    layout = OutputLayout.claim(spark, output, "world-load")
    lines = assign_line_ids(read_delivered_lines(spark, source))
    with screened(lines, feeds.WORLD_REPORTS, layout, on_error) as reports:
        return write_table(reports.select(*_WORLD_COLUMNS), layout.result)


def run_hospital_load(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    on_error: OnError = "quarantine",
) -> DataFrame:
    """Load the hospital files into a typed table, flagging inconsistent patient counts."""
    layout = OutputLayout.claim(spark, output, "hospital-load")
    lines = assign_line_ids(read_delivered_lines(spark, source))
    counts_match = col("in_ward").cast("bigint") + col("icu") == col("hospitalized")
    with screened(lines, feeds.HOSPITAL_REPORTS, layout, on_error) as reports:
        table = with_icu_ratio(reports.select(*_HOSPITAL_COLUMNS)).withColumn(
            "adds_up", counts_match
        )
        return write_table(table, layout.result)


def run_post_load(spark: SparkSession, source: Source, output: str) -> DataFrame:
    """Load valid posts from CSV exports into a table and quarantine invalid records."""
    layout = OutputLayout.claim(spark, output, "post-load")
    records = materialize(read_records(spark, source))
    with meanwhile(write_table, get_invalid_records(records), layout.rejects):
        return write_table(get_valid_posts(records), layout.result)


def run_county_gate(spark: SparkSession, source: Source, output: str) -> DataFrame:
    """Publish county files with no invalid lines and quarantine all other files in full.

    Each file is published once. Rejected files are revalidated on every run and published once
    fixed. Validation results are committed last, so an interrupted run is safe to retry.
    A published file cannot be retracted. If one has changed, each run processes all other files
    and then fails, until that file is restored or its new lines arrive under another file name.
    """
    layout = OutputLayout.claim(spark, output, "county-gate")
    validation_table = KeyedTable(
        spark, layout.state("verdicts"), _FILE_VALIDATION_SCHEMA, ["file_name"]
    )
    commit = validation_table.next_commit()
    previous_results = validation_table.read()
    lines = assign_line_ids(read_delivered_lines(spark, source))
    fingerprint = bit_xor(xxhash64("line_no", "raw_line")).alias("fingerprint")
    results = audits.validate_files(lines, feeds.COUNTIES_RAW, fingerprint)
    published = previous_results.filter("accepted").select(
        "file_name", lit(True).alias("was_published")
    )
    new_or_changed = (
        results.select(*previous_results.columns)
        .subtract(previous_results)
        .join(published, "file_name", "left")
    )
    new_or_changed = materialize(new_or_changed)
    unpublished = new_or_changed.filter(col("was_published").isNull())

    def get_file_lines(files: DataFrame) -> DataFrame:
        file_names = broadcast_if_small(files.select("file_name"))
        return lines.join(file_names, "file_name", "semi").select(*lines.columns)

    with meanwhile(
        append_once,
        get_file_lines(unpublished.filter("NOT accepted")),
        layout.rejects,
        commit,
    ):
        append_once(
            get_file_lines(unpublished.filter("accepted")), layout.result, commit
        )
    validation_table.upsert(unpublished, commit)
    if changed_file := new_or_changed.filter("was_published").first():
        raise ChangedFileError(
            f"{changed_file.file_name} has changed since it was published."
        )
    return validation_table.read().drop("fingerprint")


def run_quarantine(spark: SparkSession, source: Source, output: str) -> DataFrame:
    """Write the invalid lines from a data directory's four unquoted feeds to one table."""
    layout = OutputLayout.claim(spark, output, "quarantine")
    invalid_lines = audits.find_invalid_lines(
        audits.read_feeds(spark, source.path, audits.REQUIRED_LAYOUTS)
    )
    return write_table(invalid_lines, layout.result)


def world_feed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the world feed as a typed table, parsing quoted names and three timestamp formats."""
    return run_on_table(run_world_load, spark, data_dir, "world_lines")


def hospital_feed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the hospital feed as a typed table, with the ICU ratio for each line."""
    return run_on_table(run_hospital_load, spark, data_dir, "hospital_lines")


def post_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load posts from whole CSV exports, handling embedded commas, quotes and line breaks."""
    return run_on_table(run_post_load, spark, data_dir, "post_files")


def post_csv_linewise_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the post exports with the splittable, line-by-line CSV reader."""
    return parse_posts_linewise(
        read_exports(spark, get_table_source(data_dir, "post_files"))
    )


def county_file_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each county file, accepting it only if every line is valid for the county job."""
    return run_on_table(run_county_gate, spark, data_dir, "county_lines")


def bad_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invalid lines from the four unquoted feeds, with their rejection reasons."""
    return run_quarantine(spark, Source(data_dir, "parquet"), fresh_folder(spark))
