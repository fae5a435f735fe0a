"""Data quality audits of the input feeds and their impact on downstream jobs."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_if,
    length,
    lit,
    min_by,
    struct,
    when,
    zip_with,
)

from crestline.functions.dates import (
    LENIENT_TIMESTAMP_PATTERN,
    STANDARD_TIMESTAMP_PATTERN,
    loose_time,
)
from crestline.functions.fields import count_fields, count_unfilled_fields, split_fields
from crestline.functions.text import matches_fully
from crestline.operators.projection import compute_once
from crestline.sources import feeds
from crestline.sources.layout import Layout
from crestline.sources.tables import read_table

LINE_FEEDS = ("province", "state", "world", "hospital", "county")

# Minimum layout a line must satisfy in each unquoted feed.
REQUIRED_LAYOUTS = {
    "province": feeds.PROVINCE_TOTALS,
    "hospital": feeds.HOSPITAL_LOADS,
    "county": feeds.COUNTY_CASES,
    "state": feeds.STATE_HOSPITALIZED,
}


def read_feeds(
    spark: SparkSession, data_dir: str, feed_names: Iterable[str]
) -> dict[str, DataFrame]:
    """Read the raw line table of each given feed, keyed by feed name."""
    return {name: read_table(spark, data_dir, f"{name}_lines") for name in feed_names}


def find_invalid_lines(lines_by_feed: Mapping[str, DataFrame]) -> DataFrame:
    """Return the lines, including headers, that fail ``REQUIRED_LAYOUTS``, with the reason."""
    inspected = {
        feed: REQUIRED_LAYOUTS[feed].inspect(lines)
        for feed, lines in lines_by_feed.items()
    }
    return _union_feeds(inspected, "line_id", "reason", "raw_line").filter(
        col("reason").isNotNull()
    )


def profile_field_counts(lines_by_feed: Mapping[str, DataFrame]) -> DataFrame:
    """Count each feed's lines by number of fields, with and without trailing empty fields."""
    line = col("raw_line")
    return (
        _union_feeds(lines_by_feed, "line_id", "raw_line")
        .withColumn("width", count_fields(line))
        .withColumn("filled_width", col("width") - count_unfilled_fields(line))
        .groupBy("feed", "width", "filled_width")
        .agg(
            count("*").alias("line_count"),
            F.max(length(line)).alias("longest"),
            F.min("line_id").alias("first_line_id"),
        )
    )


def check_headers(lines: DataFrame, header: str) -> DataFrame:
    """Compare each file's first line with ``header`` and count header rows after the first line."""
    is_header = col("raw_line") == header
    file_stats = lines.groupBy("file_name").agg(
        min_by("raw_line", struct("line_no", "line_id")).alias("first_line"),
        count_if(is_header).alias("headers"),
        count_if(~is_header).alias("other_lines"),
    )
    field_names = split_fields(col("first_line"))
    starts_with_header = col("first_line") == header
    field_matches = zip_with(
        field_names, split_fields(lit(header)), lambda a, b: a.eqNullSafe(b)
    )
    first_difference = when(
        ~starts_with_header, array_position(field_matches, False) - 1
    )
    return file_stats.select(
        "file_name",
        field_names.alias("names"),
        starts_with_header.alias("matches"),
        first_difference.cast("int").alias("first_difference"),
        (col("headers") - starts_with_header.cast("int")).alias("later_headers"),
        "other_lines",
    )


def validate_files(lines: DataFrame, layout: Layout, *extra_aggs: Column) -> DataFrame:
    """Count total and invalid lines per file; a file is ``accepted`` if all match ``layout``."""
    is_invalid = col("reason").isNotNull()
    return (
        layout.inspect(lines)
        .groupBy("file_name")
        .agg(
            count("*").alias("line_count"),
            count_if(is_invalid).alias("bad_lines"),
            F.min(when(is_invalid, col("line_no"))).alias("first_bad_line"),
            *extra_aggs,
        )
        .withColumn("accepted", col("bad_lines") == 0)
    )


def profile_post_timestamps(posts: DataFrame) -> DataFrame:
    """Count posts by client app and timestamp validation status.

    Every job that parses post timestamps drops ``missing``, ``malformed`` and ``impossible``
    values and keeps ``standard`` and ``loose`` ones.
    """
    raw_timestamp = col("posted_at")
    status = (
        when(raw_timestamp.isNull(), "missing")
        .when(
            col("time").isNotNull()
            & matches_fully(raw_timestamp, STANDARD_TIMESTAMP_PATTERN),
            "standard",
        )
        .when(col("time").isNotNull(), "loose")
        .when(matches_fully(raw_timestamp, LENIENT_TIMESTAMP_PATTERN), "impossible")
        .otherwise("malformed")
    )
    return (
        compute_once(posts, time=loose_time(raw_timestamp))
        .groupBy("client_app", status.alias("verdict"))
        .agg(
            count("*").alias("post_count"),
            F.min("time").alias("earliest"),
            F.max("time").alias("latest"),
        )
    )


def find_shifted_counts(lines: DataFrame) -> DataFrame:
    """Count and sum, per affected county, the lines whose last non-empty field is not deaths."""
    line = col("raw_line")
    is_shifted = (
        count_fields(line) - count_unfilled_fields(line)
        != feeds.COUNTY_DEATHS.position + 1
    )
    return (
        feeds.COUNTIES_RAW.parse(lines)
        .groupBy("county")
        .agg(
            count("*").alias("valid_lines"),
            count_if(is_shifted).alias("shifted_lines"),
            F.sum("count").alias("count_sum"),
            F.sum(when(is_shifted, col("count"))).alias("shifted_sum"),
        )
        .filter(col("shifted_lines") > 0)
    )


def world_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the first line of each world feed file against the expected header."""
    return check_headers(read_table(spark, data_dir, "world_lines"), feeds.WORLD_HEADER)


def field_width_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the field counts of each line feed to detect schema drift."""
    return profile_field_counts(read_feeds(spark, data_dir, LINE_FEEDS))


def post_timestamp_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many posts timestamp validation drops, and why, for each client app."""
    return profile_post_timestamps(read_table(spark, data_dir, "posts"))


def county_last_field_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where the county job's last-field rule sums a column other than deaths."""
    return find_shifted_counts(read_table(spark, data_dir, "county_lines"))


def _union_feeds(dfs_by_feed: Mapping[str, DataFrame], *columns: str) -> DataFrame:
    tagged_dfs = (
        df.select(lit(feed).alias("feed"), *columns) for feed, df in dfs_by_feed.items()
    )
    return reduce(lambda acc, df: acc.unionByName(df), tagged_dfs)
