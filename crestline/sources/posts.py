"""Read posts from CSV exports or from the posts table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, from_csv, posexplode, regexp_extract, size, when

from crestline.functions import fields
from crestline.functions.dates import loose_time
from crestline.operators.projection import compute_once
from crestline.sources.location import Source
from crestline.sources.quoted_records import read_quoted_records
from crestline.sources.tables import (
    POST_COLUMNS,
    POST_FILES_SCHEMA,
    POSTS_SCHEMA,
    read_batch,
    read_stream,
)

# The "text" format follows RFC 4180. "linewise" is Spark's default CSV dialect, which avoids a
# shuffle but splits posts that contain a line break into multiple rows.
_LINEWISE_OPTIONS = {"multiLine": "false", "escape": "\\"}


def read_posts(spark: SparkSession, source: Source) -> DataFrame:
    """Read posts as thirteen string columns, from valid CSV records or from a table."""
    if source.format == "text":
        return get_valid_posts(read_records(spark, source)).drop("file_id")
    return read_batch(spark, _resolve_source_format(source), POSTS_SCHEMA)


def stream_posts(spark: SparkSession, source: Source) -> DataFrame:
    """Stream posts from incoming files, reading each file whole. See :func:`read_posts`."""
    if source.format == "text":
        exports = _to_exports(
            read_stream(spark, _to_wholetext_source(source), "csv_text string")
        )
        return get_valid_posts(parse_export_records(exports)).drop("file_id")
    return read_stream(spark, _resolve_source_format(source), POSTS_SCHEMA)


def parse_post_times(posts: DataFrame) -> DataFrame:
    """Add ``time``, ``day`` and ``location`` columns, dropping posts without a valid timestamp."""
    return (
        compute_once(posts, time=loose_time(col("posted_at")))
        .filter(col("time").isNotNull())
        .withColumns(
            {"day": col("time").cast("date"), "location": col("user_location")}
        )
    )


def read_exports(spark: SparkSession, source: Source) -> DataFrame:
    """Read each export as one (``file_id``, ``csv_text``) row. A text file's ID is its path."""
    if source.format == "text":
        return _to_exports(
            read_batch(spark, _to_wholetext_source(source), "csv_text string")
        )

    # Each row is an entire export, so the table may be a single row group, which Spark cannot split.
    exports = read_batch(spark, source, POST_FILES_SCHEMA)
    parallelism = spark.sparkContext.defaultParallelism
    return (
        exports
        if len(exports.inputFiles()) >= parallelism
        else exports.repartition("file_id")
    )


def read_records(spark: SparkSession, source: Source) -> DataFrame:
    """Read records from CSV files of any size or an exports table. See :func:`parse_export_records`."""
    if source.format == "text":
        return _validate_records(read_quoted_records(spark, source))
    return parse_export_records(read_exports(spark, source))


def parse_export_records(exports: DataFrame) -> DataFrame:
    """Parse exports into RFC 4180 records, skipping headers. ``record_no`` starts at 1.

    Valid records have thirteen ``fields``. Invalid ones have a ``reason`` and the raw ``record``.
    """
    records = posexplode(fields.split_quoted_records(col("csv_text")))
    return _validate_records(
        exports.select("file_id", records.alias("record_no", "record"))
    )


def get_valid_posts(records: DataFrame) -> DataFrame:
    """Convert valid ``records`` to posts, replacing empty fields with null."""

    def parse_field(position: int) -> Column:
        field = fields.field_at(col("fields"), position)
        return when(field != "", fields.undouble_quotes(field))

    columns = (
        parse_field(position).alias(name) for position, name in enumerate(POST_COLUMNS)
    )
    return records.filter(col("reason").isNull()).select("file_id", *columns)


def get_invalid_records(records: DataFrame) -> DataFrame:
    """Return the records that :func:`get_valid_posts` drops, with their position and ``reason``."""
    return records.filter(col("reason").isNotNull()).drop("fields")


def parse_posts_linewise(exports: DataFrame) -> DataFrame:
    """Parse ``exports`` using the ``"linewise"`` format and add each row's ``line_no``.

    Every physical line is a record, and a backslash escapes a quote. Blank lines are skipped, and
    the first non-blank line is the header. Missing fields are null and extra fields are dropped.
    """
    leading_whitespace = regexp_extract("csv_text", r"\A[\x00-\x20]*+", 0)
    header_index = size(fields.split_physical_lines(leading_whitespace)) - 1
    lines = exports.withColumn("header_at", header_index).select(
        "file_id",
        "header_at",
        posexplode(fields.split_physical_lines(col("csv_text"))).alias("at", "line"),
    )
    return (
        lines.filter(
            (col("at") > col("header_at")) & col("line").rlike(r"[^\x00-\x20]")
        )
        .withColumn("post", from_csv("line", POSTS_SCHEMA, _LINEWISE_OPTIONS))
        .select("file_id", (col("at") + 1).cast("bigint").alias("line_no"), "post.*")
    )


def _validate_records(records: DataFrame) -> DataFrame:
    records = records.filter((col("record_no") > 0) & (col("record") != ""))
    reason = (
        when(col("fields").isNull(), "quoting")
        .when(size("fields") < len(POST_COLUMNS), "short")
        .when(size("fields") > len(POST_COLUMNS), "long")
    )
    parsed = compute_once(records, fields=fields.split_quoted_fields(col("record")))
    is_valid = col("reason").isNull()
    return parsed.withColumn("reason", reason).withColumns(
        {
            "fields": when(is_valid, col("fields")),
            "record": when(~is_valid, col("record")),
        }
    )


def _to_wholetext_source(source: Source) -> Source:
    return Source(source.path, "text", {**source.options, "wholetext": "true"})


def _to_exports(files: DataFrame) -> DataFrame:
    return files.select(col("_metadata.file_path").alias("file_id"), "csv_text")


def _resolve_source_format(source: Source) -> Source:
    if source.format != "linewise":
        return source
    return Source(
        source.path, "csv", {"header": "true", **_LINEWISE_OPTIONS, **source.options}
    )
