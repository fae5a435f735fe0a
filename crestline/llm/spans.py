"""Utilities for merging overlapping or adjacent spans and removing them from document text."""

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    sort_array,
    struct,
)

from crestline.llm.batches import map_text_batches, to_python_list
from crestline.llm.corpus import prepare_join_side, checkpoint_rows, select_texts

SPANS_SCHEMA = "array<struct<start: int, end: int>>"


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ``(doc_id, start, end)`` rows into sorted ``spans`` per doc."""
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("after_gap", col("start") > prev_max_end)
        .withColumn("run", count_if("after_gap").over(doc_window))
        .groupBy("doc_id", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("doc_id")
        .agg(
            sort_array(collect_list(struct("start", "end")))
            .cast(SPANS_SCHEMA)
            .alias("spans")
        )
    )


def with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Return each document's ``doc_id``, binary ``text`` and ``spans`` (empty if it has none)."""
    return (
        select_texts(docs, "binary")
        .join(
            prepare_join_side(checkpoint_rows(spans.select("doc_id", "spans"))),
            "doc_id",
            "left",
        )
        .withColumn("spans", coalesce("spans", array().cast(SPANS_SCHEMA)))
    )


def remove_byte_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove byte spans, returning each document's ``n_bytes``, ``spans`` and ``kept`` bytes."""
    schema = f"doc_id bigint, n_bytes bigint, spans {SPANS_SCHEMA}, kept binary"
    return map_text_batches(with_spans(docs, spans), _cut, schema)


def strip_spans(text: bytes, starts: list[int], ends: list[int]) -> bytes:
    """Return ``text`` with the given spans removed. Spans must be sorted and disjoint."""
    return b"".join(
        text[a:b] for a, b in zip([0, *ends], [*starts, len(text)], strict=True)
    )


def _cut(rows: pa.RecordBatch) -> dict:
    texts = to_python_list(rows["text"])
    cleaned_texts = [
        strip_spans(
            text, [span["start"] for span in spans], [span["end"] for span in spans]
        )
        for text, spans in zip(texts, rows["spans"].to_pylist(), strict=True)
    ]
    return {
        "doc_id": rows["doc_id"],
        "n_bytes": pa.array(map(len, texts), pa.int64()),
        "spans": rows["spans"],
        "kept": pa.array(cleaned_texts, pa.binary()),
    }
