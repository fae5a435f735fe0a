"""Readers that load a feed's raw lines from text files or a line table."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    unix_date,
)

from crestline.functions.dates import to_utc_ntz
from crestline.functions.fields import split_fields
from crestline.operators.skew import broadcast_if_small
from crestline.sources.location import Source
from crestline.sources.tables import (
    DELIVERED_LINES_SCHEMA,
    RECEIVED_LINES_SCHEMA,
    read_batch,
    read_stream,
)
from crestline.storage import materialize

_TEXT_SCHEMA = "raw_line string"
_IDS_PER_DELIVERY = 10**13


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names in a text file's first line, or an empty list for an empty file."""
    first_block_df = spark.read.text(path).filter(
        col("_metadata.file_block_start") == 0
    )
    header_row = first_block_df.select(split_fields(col("value"))).first()
    return header_row[0] if header_row else []


def read_delivered_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Read delivered lines with at least ``file_name``, ``delivered_on`` and ``raw_line``.

    A text file's delivery date comes from its ``delivered_on=yyyy-MM-dd`` partition, or from its
    modification date if the source is unpartitioned. Text lines are not assigned IDs here because
    most jobs do not need them; see :func:`assign_line_ids`.
    """
    if source.format == "text":
        return _with_delivery_metadata(read_batch(spark, source, _TEXT_SCHEMA))
    return read_batch(spark, source, DELIVERED_LINES_SCHEMA)


def list_delivered_files(spark: SparkSession, source: Source) -> DataFrame:
    """List ``delivered_on`` and ``file_name`` per non-empty file, without opening text files."""
    if source.format != "text":
        return (
            read_delivered_lines(spark, source)
            .select("delivered_on", "file_name")
            .distinct()
        )
    files_df = spark.read.load(source.path, "binaryFile", **source.options).filter(
        "length > 0"
    )
    metadata_df = _with_delivery_metadata(files_df.withColumn("raw_line", lit("")))
    return metadata_df.select("delivered_on", "file_name")


def read_delivered_files(
    spark: SparkSession, source: Source, files_df: DataFrame
) -> DataFrame:
    """Like :func:`read_delivered_lines`, but limited to ``files_df``, which must be materialized.

    Text files are filtered on literal names so the scan can prune the others. This collects the
    names to the driver, which has already listed every file anyway.
    """
    lines_df = read_delivered_lines(spark, source)
    if source.format == "text":
        file_names = [row.file_name for row in files_df.select("file_name").collect()]
        return lines_df.filter(col("file_name").isin(file_names))
    delivery_dates = [
        row.delivered_on for row in files_df.select("delivered_on").distinct().collect()
    ]
    return (
        lines_df.filter(col("delivered_on").isin(delivery_dates))
        .join(broadcast_if_small(files_df), ["delivered_on", "file_name"], "semi")
        .select(*lines_df.columns)
    )


def stream_delivered_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Like :func:`read_delivered_lines`, but stream the files as they arrive."""
    if source.format == "text":
        return _with_delivery_metadata(read_stream(spark, source, _TEXT_SCHEMA))
    return read_stream(spark, source, DELIVERED_LINES_SCHEMA)


def read_received_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Read a recorded stream as a line table. For text files, ``received_at`` is the file mtime."""
    if source.format != "text":
        return read_batch(spark, source, RECEIVED_LINES_SCHEMA)
    text_df = read_batch(spark, source, _TEXT_SCHEMA)
    lines_df = _with_file_metadata(
        text_df, to_utc_ntz(col("_metadata.file_modification_time"))
    )
    return assign_line_ids(lines_df, after_id=lit(0)).select(
        "line_id", col("delivered_on").alias("received_at"), "raw_line"
    )


def stream_received_lines(
    spark: SparkSession, source: Source, by_arrival: bool = False
) -> DataFrame:
    """Stream lines with at least the ``received_at`` and ``raw_line`` columns.

    A line table is replayed with its recorded timestamps. Text files and messages get the
    micro-batch processing time in UTC, which Spark checkpoints, so retries produce the same rows.
    ``by_arrival`` uses the file modification time or message ``timestamp`` instead. These are
    independent of processing speed, but may be out of order.
    """
    processing_time = current_timestamp()
    if not source.path:
        options = {"includeTimestamp": "true", **source.options}
        stream_df = spark.readStream.load(format=source.format, **options)
        arrival_time = (
            col("timestamp") if "timestamp" in stream_df.columns else processing_time
        )
    elif source.format == "text":
        stream_df = read_stream(spark, source, "value string")
        arrival_time = col("_metadata.file_modification_time")
    else:
        return read_stream(spark, source, RECEIVED_LINES_SCHEMA)
    return stream_df.select(
        to_utc_ntz(arrival_time if by_arrival else processing_time).alias(
            "received_at"
        ),
        col("value").cast("string").alias("raw_line"),
    )


def is_replay_source(source: Source) -> bool:
    """Return whether ``source`` is a line table to replay, rather than live text or messages."""
    return bool(source.path) and source.format != "text"


def assign_line_ids(lines_df: DataFrame, after_id: Column | None = None) -> DataFrame:
    """Add ``line_no`` and ``line_id`` to raw text lines. Line tables are returned unchanged.

    IDs are ordered by delivery date, file name and line. They start after ``after_id``, or else
    after an offset derived from the delivery date, so a delivery's IDs are stable across reads.

    Lines are numbered within each file block and offset by the row counts of preceding blocks, so
    large files stay split across tasks. The input is materialized first because a second scan
    might produce different block boundaries.
    """
    if "line_id" in lines_df.columns:
        return lines_df
    date_offset = unix_date(col("delivered_on").cast("date")) * _IDS_PER_DELIVERY
    after_id = date_offset if after_id is None else coalesce(after_id, date_offset)
    block_keys = ["delivered_on", "file_name", "block_start"]
    indexed_df = materialize(lines_df.withColumn("row", monotonically_increasing_id()))

    def compute_offset(partition_col: str) -> Column:
        cumulative_rows = F.sum("size").over(
            Window.partitionBy(partition_col).orderBy(*block_keys)
        )
        return cumulative_rows - col("last_row")

    offsets_df = (
        indexed_df.groupBy(*block_keys)
        .agg(F.max("row").alias("last_row"), count("*").alias("size"))
        .withColumn("after_id", after_id)
        .select(
            *block_keys,
            (col("after_id") + compute_offset("after_id")).alias("id_shift"),
            compute_offset("file_name").alias("no_shift"),
        )
    )
    return indexed_df.join(
        broadcast_if_small(materialize(offsets_df)), block_keys
    ).select(
        (col("row") + col("id_shift")).alias("line_id"),
        "file_name",
        (col("row") + col("no_shift")).alias("line_no"),
        "delivered_on",
        "raw_line",
    )


def _with_delivery_metadata(text_df: DataFrame) -> DataFrame:
    is_date_partitioned = "delivered_on" in text_df.columns
    delivered_on = col(
        "delivered_on" if is_date_partitioned else "_metadata.file_modification_time"
    )
    return _with_file_metadata(text_df, delivered_on.cast("date"))


def _with_file_metadata(text_df: DataFrame, arrival_time: Column) -> DataFrame:
    return text_df.select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("block_start"),
        arrival_time.alias("delivered_on"),
        "raw_line",
    )
