"""Idempotent document and table writers: reruns and retried triggers create no duplicates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    from_json,
    lag,
    lead,
    lit,
    pmod,
    rtrim,
    sequence,
    sort_array,
    to_json,
    when,
    xxhash64,
)

from crestline.functions.text import string_array
from crestline.sinks.output import read_or_empty

_OPENING, _CLOSING = '{"content":[', "]}"


def write_documents(
    rows: DataFrame, path: str, format: str = "json", **options: str
) -> DataFrame:
    """Overwrite ``path`` with one document per row and return the data read back from it.

    Null fields are included. ``format`` may be any data source on Spark's classpath.
    """
    rows.write.option("ignoreNullFields", False).save(
        path, format, "overwrite", **options
    )
    return rows.sparkSession.read.load(path, format, rows.schema, **options)


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``rows`` and return the written table."""
    return write_documents(rows, path, "parquet")


def write_partitions(
    rows: DataFrame,
    path: str,
    *columns: str,
    format: str = "parquet",
    **options: object,
) -> None:
    """Write ``rows`` partitioned by ``columns``, using dynamic partition overwrite."""
    writer = rows.write.options(
        partitionOverwriteMode="dynamic", ignoreNullFields=False, **options
    )
    writer.save(path, format, "overwrite", partitionBy=list(columns))


def write_batches(rows: DataFrame, path: str, format: str = "parquet") -> None:
    """Write ``rows`` partitioned by ``batch_start``. A retried batch overwrites its partition."""
    write_partitions(rows, path, "batch_start", format=format)


def append_once(rows: DataFrame, path: str, commit: int) -> None:
    """Append ``rows`` to a Parquet table. A retried ``commit`` overwrites its own partition."""
    write_table(rows, f"{path}/commit={commit}")


def write_batch_documents(
    rows: DataFrame, path: str, entry_cols: Sequence[str]
) -> None:
    """Write one ``{"content": [...]}`` JSON file per batch, with sorted rows as string arrays.

    Entries are streamed from a sort, one per line, so document size is unbounded. A row that is
    null in the first of ``entry_cols`` adds no entry, but ensures its batch gets a document.
    """
    window = Window.partitionBy("batch_start").orderBy(
        asc_nulls_last(entry_cols[0]), *entry_cols[1:]
    )
    has_next_entry = lead(col(entry_cols[0]).isNotNull()).over(window)
    entry_json = concat(
        to_json(string_array(*entry_cols)), when(has_next_entry, ",").otherwise("")
    )
    lines = concat_ws(
        "\n",
        when(lag(lit(True)).over(window).isNull(), _OPENING),
        when(col(entry_cols[0]).isNotNull(), entry_json),
        when(has_next_entry.isNull(), _CLOSING),
    )
    text_df = rows.select("batch_start", lines.alias("lines")).filter(
        col("lines") != ""
    )
    write_partitions(text_df, path, "batch_start", format="text", maxRecordsPerFile=0)


def read_batch_entries(spark: SparkSession, path: str) -> DataFrame:
    """Read batch documents as splittable text: one row per ``entry``, null for wrapper lines."""
    lines_df = read_or_empty(spark, path, "line string, batch_start string", "text")
    entry = from_json(rtrim("line", lit(",")), "array<string>")
    return lines_df.select(
        col("batch_start").cast("timestamp_ntz"),
        when(col("line").startswith("["), entry).alias("entry"),
    )


def nest_documents(
    rows: DataFrame, key_col: str, entry_cols: Sequence[str], parts: int = 1
) -> DataFrame:
    """Nest entries like :func:`write_batch_documents`, returning one row per document.

    To fit database limits on document size, each key is split into exactly ``parts`` documents,
    which may be empty. Each document includes ``part`` and ``parts`` columns.
    """
    entry = when(col(entry_cols[0]).isNotNull(), string_array(*entry_cols)).alias(
        "entry"
    )
    part = pmod(xxhash64(*entry_cols), lit(parts)).cast("int").alias("part")
    all_parts = explode(sequence(lit(0), lit(parts - 1)))
    return (
        rows.select(key_col, part, entry)
        .union(rows.select(key_col).distinct().select(key_col, all_parts, lit(None)))
        .groupBy(key_col, "part", lit(parts).alias("parts"))
        .agg(sort_array(collect_list("entry")).alias("content"))
    )
