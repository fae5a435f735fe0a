"""Import raw feed files into the data directory that the reports read."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from crestline.sinks.documents import write_table
from crestline.sinks.output import OutputLayout
from crestline.sources.lines import (
    assign_line_ids,
    read_delivered_lines,
    read_received_lines,
)
from crestline.sources.location import Source
from crestline.sources.posts import read_exports, read_posts
from crestline.sources.tables import get_table_source


def _read_numbered_lines(spark: SparkSession, source: Source) -> DataFrame:
    return assign_line_ids(read_delivered_lines(spark, source))


def _read_numbered_exports(spark: SparkSession, source: Source) -> DataFrame:
    exports = read_exports(spark, source)
    id_is_file_name = source.format == "text"
    return (
        exports.withColumn("file_id", xxhash64("file_id"))
        if id_is_file_name
        else exports
    )


_READERS = {
    "province_lines": read_received_lines,
    "state_lines": read_received_lines,
    "world_lines": _read_numbered_lines,
    "hospital_lines": _read_numbered_lines,
    "county_lines": _read_numbered_lines,
    "posts": read_posts,
    "post_files": _read_numbered_exports,
}


def run_import(
    spark: SparkSession, source: Source, output: str, *, table: str
) -> DataFrame:
    """Write a feed's files, unparsed, to one table in the data directory ``output``.

    Other tables in the directory are left unchanged.
    """
    if table not in _READERS:
        raise ValueError(f"table must be one of {tuple(_READERS)}, not {table!r}.")
    layout = OutputLayout.claim(spark, output, "import")
    return write_table(
        _READERS[table](spark, source), get_table_source(layout.root, table).path
    )
