"""Schemas for the tables in a data directory, and batch and streaming source readers."""

import posixpath
import re

from pyspark.sql import DataFrame, SparkSession

from crestline.sources.location import Source
from crestline.storage import resolve_hadoop_path

# The columns of a post export, in CSV field order.
POST_COLUMNS = (
    "user_name",
    "user_location",
    "user_description",
    "user_created",
    "user_followers",
    "user_friends",
    "user_favourites",
    "user_verified",
    "posted_at",
    "post_text",
    "hashtags",
    "client_app",
    "is_repost",
)

RECEIVED_LINES_SCHEMA = "line_id bigint, received_at timestamp_ntz, raw_line string"
DELIVERED_LINES_SCHEMA = "line_id bigint, file_name string, line_no bigint, delivered_on date, raw_line string"
POSTS_SCHEMA = ", ".join(f"{name} string" for name in POST_COLUMNS)
POST_FILES_SCHEMA = "file_id bigint, csv_text string"

SCHEMAS = {
    "province_lines": RECEIVED_LINES_SCHEMA,
    "state_lines": RECEIVED_LINES_SCHEMA,
    "world_lines": DELIVERED_LINES_SCHEMA,
    "hospital_lines": DELIVERED_LINES_SCHEMA,
    "county_lines": DELIVERED_LINES_SCHEMA,
    "posts": POSTS_SCHEMA,
    "post_files": POST_FILES_SCHEMA,
}

# By default Spark ignores newly arrived files whose modification time is more than a week old.
_STREAM_OPTIONS = {"maxFileAge": "36500d"}


def get_table_source(data_dir: str, table: str) -> Source:
    """Return the source for the Parquet file or directory of ``table`` in ``data_dir``."""
    return Source(posixpath.join(data_dir, f"{table}.parquet"), "parquet")


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``table`` from a data directory."""
    return read_batch(spark, get_table_source(data_dir, table), SCHEMAS[table])


def read_batch(spark: SparkSession, source: Source, schema: str) -> DataFrame:
    """Read ``source`` as a batch with an explicit schema."""
    return spark.read.load(source.path, source.format, schema, **source.options)


def read_stream(spark: SparkSession, source: Source, schema: str) -> DataFrame:
    """Read ``source`` as a file stream with an explicit schema."""
    options = {**_STREAM_OPTIONS, **source.options}
    return spark.readStream.load(
        _to_stream_path(spark, source.path), source.format, schema, **options
    )


def _to_stream_path(spark: SparkSession, path: str) -> str:
    """Convert a single-file path to a glob, since file streams only accept directories and globs."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.isFile(hadoop_path):
        return path
    parent_dir, file_name = posixpath.split(path)
    return posixpath.join(
        parent_dir, "{" + re.sub(r"[\\*?\[\]{},]", r"\\\g<0>", file_name) + "}"
    )
