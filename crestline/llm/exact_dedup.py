"""Sort-based exact deduplication using only built-in Spark functions.

Rows are range-partitioned on sampled boundaries. Each range is sorted externally so that duplicates
are adjacent, and each row's full content is compared with the previous row's. The range key is
salted with a hash of the id, so large duplicate groups are split across ranges to avoid skew. Only
the runs at either end of a range can continue in another range, so a second pass merges just those.
"""

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    from_json,
    get,
    lag,
    last,
    lit,
    sha2,
    substring,
    when,
    xxhash64,
)

from crestline.llm.corpus import (
    lower_ascii,
    keep_documents,
    checkpoint_rows,
    select_texts,
    exclude_documents,
)

RANGES_PER_PARTITION = 8
SAMPLES_PER_RANGE = 16
MAX_RANGES = 1 << 17

_PREFIX_BYTES = 8


def find_exact_duplicates(
    docs: DataFrame,
    *,
    keep: str = "smallest",
    normalize: Callable[[Column], Column] = lower_ascii,
    ranges: int | None = None,
) -> DataFrame:
    """Group documents whose texts are identical after applying ``normalize``.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the ``"smallest"`` or ``"largest"`` id
    in its group), ``group_size``, ``kept`` and ``text_sha256`` of the normalized text. Null and
    empty texts form one group. Repeated rows count as additional duplicates, and exactly one row
    per group is marked ``kept``. Equality is always checked on the full text, never on a hash.
    ``ranges`` only affects how work is distributed; its default is derived from
    ``spark.sql.shuffle.partitions``.

    Texts are never truncated. Extra columns and rows with a null id are ignored, and empty input
    produces an empty result.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}.")
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = ranges or min(RANGES_PER_PARTITION * n_partitions, MAX_RANGES)

    texts = select_texts(docs)
    boundaries = _sample_range_boundaries(texts, normalize, ranges)
    bucketed = _with_salted_key(texts, normalize).select(
        "doc_id", "content", "head", _find_range_index(boundaries)
    )
    runs = checkpoint_rows(
        _mark_duplicate_runs(
            bucketed, asc("doc_id") if keep == "smallest" else desc("doc_id")
        )
    )

    # Small enough to broadcast: at most two rows of four numeric columns per range.
    merged_runs = broadcast(
        _merge_boundary_runs(runs, F.min if keep == "smallest" else F.max)
    )
    keep_id = coalesce("joined_leader", "leader")
    return runs.join(merged_runs, ["range", "leader"], "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("joined_size", "run_size").alias("group_size"),
        (col("opens") & (col("doc_id") == keep_id)).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, **options: object) -> DataFrame:
    """Keep one row per duplicate group. ``options`` are passed to ``find_exact_duplicates``."""
    duplicates = checkpoint_rows(
        find_exact_duplicates(docs, **options).filter("NOT kept").drop("text_sha256")
    )
    deduplicated = exclude_documents(docs, duplicates)
    repeated_keep_ids = duplicates.filter("doc_id = keep_id")
    if repeated_keep_ids.isEmpty():
        return deduplicated
    return deduplicated.union(
        keep_documents(docs, repeated_keep_ids).dropDuplicates(["doc_id"])
    )


def _with_salted_key(
    texts: DataFrame, normalize: Callable[[Column], Column]
) -> DataFrame:
    """Add ``head``, a short content fingerprint, and ``key``, the fingerprint plus a salt."""
    prefix = F.hex(substring("content", 1, _PREFIX_BYTES))
    return (
        texts.select("doc_id", normalize(col("text")).cast("binary").alias("content"))
        .withColumn("head", concat_ws(" ", prefix, F.hex(xxhash64("content"))))
        .withColumn("key", concat_ws(" ", "head", F.hex(xxhash64("doc_id"))))
    )


def _sample_range_boundaries(
    texts: DataFrame, normalize: Callable[[Column], Column], ranges: int
) -> list[str]:
    fraction = min(1.0, SAMPLES_PER_RANGE * ranges / max(texts.count(), 1))
    sample = _with_salted_key(texts.sample(fraction, seed=1), normalize).select("key")
    keys = sorted(row.key for row in sample.collect()) or [""]
    return sorted({keys[index * len(keys) // ranges] for index in range(1, ranges)})


def _find_range_index(boundaries: list[str]) -> Column:
    """Count the boundaries less than or equal to ``key`` using binary search."""
    boundary_array = from_json(lit(json.dumps(boundaries)), "array<string>")
    steps = [1 << bit for bit in range(len(boundaries).bit_length(), -1, -1)]

    def advance(acc: Column, step: Column) -> Column:
        return acc + when(
            get(boundary_array, acc + step - 1) <= col("key"), step
        ).otherwise(0)

    return aggregate(lit(steps), lit(0), advance).alias("range")


def _mark_duplicate_runs(bucketed: DataFrame, tie_breaker: Column) -> DataFrame:
    """Mark runs of identical content, retaining content only for the first row of boundary runs."""
    range_window = Window.partitionBy("range")
    ordered_window = range_window.orderBy("content", tie_breaker)
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_boundary = col("head").isin(
        F.min("head").over(range_window), F.max("head").over(range_window)
    )
    return (
        bucketed.withColumn(
            "opens", ~col("content").eqNullSafe(lag("content").over(ordered_window))
        )
        .withColumn(
            "leader", last(when(col("opens"), col("doc_id")), True).over(running_window)
        )
        .select(
            "doc_id",
            "range",
            "leader",
            "opens",
            sha2("content", 256).alias("text_sha256"),
            when(col("opens") & is_boundary, col("content")).alias("border_content"),
        )
        .withColumn("run_size", count("*").over(Window.partitionBy("range", "leader")))
    )


def _merge_boundary_runs(
    runs: DataFrame, leader_agg: Callable[[str], Column]
) -> DataFrame:
    content_window = Window.partitionBy("border_content")
    return runs.filter(col("border_content").isNotNull()).select(
        "range",
        "leader",
        leader_agg("leader").over(content_window).alias("joined_leader"),
        F.sum("run_size").over(content_window).alias("joined_size"),
    )
