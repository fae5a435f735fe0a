"""DataFrame helpers shared by the corpus operators. None of them runs Python on executors."""

import string
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    coalesce,
    col,
    lit,
    translate,
    when,
)
from pyspark.sql.types import ArrayType, StructField, StructType

from crestline.functions.text import lower_case
from crestline.operators.skew import BROADCAST_THRESHOLD_BYTES
from crestline.session import default_settings
from crestline.storage import resolve_hadoop_path, materialize

_CHECKPOINT_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Arrow batches sent to Python are held off-heap twice, and default to 10,000 full texts each.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}
_SMALL_INPUT_BYTES_PER_CORE = 4 * 1024 * 1024


def select_texts(docs: DataFrame, text_type: str = "string") -> DataFrame:
    """Select rows with a ``doc_id`` and cast ``text`` to ``text_type``, treating null as empty."""
    return docs.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("bigint").alias("doc_id"),
        coalesce("text", lit("")).cast(text_type).alias("text"),
    )


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters and leave all other characters unchanged.

    ``translate`` is several times slower than ``lower``, so it is used only for texts in which
    ``lower`` might change a non-ASCII letter.
    """
    maybe_non_ascii_upper = r"[^\x00-\xBF\xDF-\xFF]"
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(text.rlike(maybe_non_ascii_upper), translated).otherwise(
        lower_case(text)
    )


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition the input if it is too small for its scan to use all cores."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    size_bytes = int(
        str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return (
        rows.repartition(parallelism)
        if size_bytes < parallelism * _SMALL_INPUT_BYTES_PER_CORE
        else rows
    )


def checkpoint_rows(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory and clean up the upstream shuffle files."""
    with default_settings(rows.sparkSession, _CHECKPOINT_SETTINGS):
        return materialize(rows.select("*"))


@contextmanager
def stored_briefly(rows: DataFrame) -> Iterator[DataFrame]:
    """Yield a temporary checkpoint created by :func:`checkpoint_rows` and delete it on exit.

    Any derived DataFrame used after the ``with`` block must be materialized inside the block.
    """
    checkpointed = checkpoint_rows(rows)
    try:
        yield checkpointed
    finally:
        checkpoint_dir = (
            checkpointed._jdf.queryExecution().logical().rdd().getCheckpointFile()
        )
        if checkpoint_dir.isDefined():
            file_system, path = resolve_hadoop_path(
                rows.sparkSession, checkpoint_dir.get()
            )
            file_system.delete(path, True)


def prepare_join_side(
    checkpointed: DataFrame, max_bytes: int = BROADCAST_THRESHOLD_BYTES
) -> DataFrame:
    """Broadcast ``checkpointed`` if its estimated size is at most ``max_bytes``.

    The estimate assumes numeric and numeric array columns. Operator results are much smaller than
    the texts they are joined to, so this often avoids shuffling the texts. Larger inputs fall back
    to a regular shuffle join.
    """
    row_bytes = sum(
        map(_estimate_field_bytes, checkpointed.schema), start=lit(16).cast("bigint")
    )
    size_bytes = checkpointed.agg(F.sum(row_bytes)).first()[0] or 0
    return broadcast(checkpointed) if size_bytes <= max_bytes else checkpointed


def exclude_documents(docs: DataFrame, excluded_ids: DataFrame) -> DataFrame:
    """Filter ``docs`` to rows whose ``doc_id`` is non-null and not in ``excluded_ids``."""
    return _join_on_doc_id(
        docs.filter(col("doc_id").isNotNull()), excluded_ids, "left_anti"
    )


def keep_documents(docs: DataFrame, included_ids: DataFrame) -> DataFrame:
    """Filter ``docs`` to rows whose ``doc_id`` is in ``included_ids``."""
    return _join_on_doc_id(docs, included_ids, "left_semi")


def _join_on_doc_id(docs: DataFrame, other_docs: DataFrame, how: str) -> DataFrame:
    ids = prepare_join_side(
        checkpoint_rows(other_docs.select(col("doc_id").alias("other_id")))
    )
    return docs.join(ids, docs["doc_id"] == ids["other_id"], how)


def _estimate_field_bytes(field: StructField) -> Column:
    if not isinstance(field.dataType, ArrayType):
        return lit(8)
    element_type = field.dataType.elementType
    element_bytes = (
        8 * (len(element_type) + 2) if isinstance(element_type, StructType) else 8
    )
    return 24 + element_bytes * coalesce(array_size(field.name), lit(0)).cast("bigint")
