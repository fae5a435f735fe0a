"""Read records from RFC 4180 files of any size, block by block.

A line feed ends a record if an even number of double quotes precede it in the file. That count
depends on earlier blocks, so each block counts its own quotes and its record terminators for both
parities. Running totals of those counts, one row per block, give each block's starting offsets.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count_if,
    left,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    replace,
    sort_array,
    struct,
    when,
)

from crestline.sources.location import Source
from crestline.sources.tables import read_batch

_BLOCK_KEYS = ["file_id", "block_start"]
_BYTE_ORDER_MARK_SIZE = 3


def read_quoted_records(spark: SparkSession, source: Source) -> DataFrame:
    """Return ``file_id`` (the path), zero-based ``record_no`` and ``record`` without its terminator."""
    line_source = Source(source.path, "text", {**source.options, "lineSep": "\n"})
    quote_count = octet_length("line") - octet_length(replace("line", lit('"')))
    lines = (
        read_batch(spark, line_source, "line string")
        .select(
            col("_metadata.file_path").alias("file_id"),
            col("_metadata.file_block_start").alias("block_start"),
            struct(monotonically_increasing_id(), "_metadata.file_size").alias("place"),
            "line",
        )
        .repartition(*_BLOCK_KEYS)
        .withColumn("quotes", quote_count)
    )
    block_window = Window.partitionBy(*_BLOCK_KEYS).orderBy("place")
    is_record_end = (col("quotes_before") + F.sum("quotes").over(block_window)) % 2 == 0
    fragment = (
        when(col("place") == col("unended"), col("line"))
        .when(~col("ends"), concat("line", lit("\n")))
        .when(col("line").endswith("\r"), left("line", length("line") - 1))
        .otherwise(col("line"))
    )
    record_no = (
        col("ends_before")
        + count_if("ends").over(block_window)
        - col("ends").cast("int")
    )
    fragments = sort_array(collect_list(struct("block_start", "place", "piece")))
    return (
        lines.join(_compute_block_offsets(lines).hint("merge"), _BLOCK_KEYS)
        .withColumn("ends", is_record_end)
        .withColumns({"record_no": record_no, "piece": fragment})
        .groupBy("file_id", "record_no")
        .agg(array_join(fragments["piece"], "").alias("record"))
    )


def _compute_block_offsets(lines: DataFrame) -> DataFrame:
    """Count quotes and record terminators before each block, and find any unterminated last line."""
    is_even = (
        F.sum("quotes").over(Window.partitionBy(*_BLOCK_KEYS).orderBy("place")) % 2 == 0
    )
    block_stats = (
        lines.withColumn("is_even", is_even)
        .groupBy(*_BLOCK_KEYS)
        .agg(
            F.sum("quotes").alias("quotes"),
            count_if("is_even").alias("even_ends"),
            count_if(~col("is_even")).alias("odd_ends"),
            F.sum(octet_length("line") + 1).alias("size"),
            F.max("place").alias("last"),
        )
    )
    file_window = Window.partitionBy("file_id")
    running_window = file_window.orderBy("block_start")
    terminator_count = when(col("quotes_before") % 2 == 0, col("even_ends")).otherwise(
        col("odd_ends")
    )
    # The line reader strips any byte order mark and final line feed, so infer them from the file size.
    stripped_bytes = col("last.file_size") - F.sum("size").over(file_window) + 1
    is_last_block = col("block_start") == F.max("block_start").over(file_window)
    is_unterminated = is_last_block & stripped_bytes.isin(0, _BYTE_ORDER_MARK_SIZE)
    quotes_before = F.sum("quotes").over(running_window) - col("quotes")
    return block_stats.withColumn("quotes_before", quotes_before).select(
        *_BLOCK_KEYS,
        "quotes_before",
        (F.sum(terminator_count).over(running_window) - terminator_count).alias(
            "ends_before"
        ),
        when(is_unterminated, col("last")).alias("unended"),
    )
