"""Exact substring deduplication: remove long repeated passages using suffix arrays.

A suffix array of the whole corpus does not fit on one machine, so the corpus is partitioned into
blocks that co-locate identical strings. A *window* is a substring of the minimum match length. Its
*anchor* is its fixed-width substring with the smallest hash (Schleimer et al., "Winnowing", 2003),
so identical windows have identical anchors. Consecutive windows that share an anchor form a
*segment*, and segments are partitioned by anchor. Each block is then searched using its
Burrows-Wheeler transform (see ``bwt``).

Three optimizations bound the work without missing any match. Segments with a unique anchor are
filtered out before their text is shuffled. Identical segments are deduplicated and shuffled once,
with a weight. Segments of a skewed anchor that would overload a task are recursively repartitioned
using wider anchors, up to the full window length.
"""

from collections.abc import Callable
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, pmod, struct, substr, xxhash64

from crestline.llm import bwt
from crestline.llm.batches import (
    lengths_to_offsets,
    extend_hashes,
    flatten_bytes,
    map_groups,
    map_text_batches,
    concat_ranges,
    find_run_offsets,
)
from crestline.llm.corpus import repartition_if_small, checkpoint_rows, select_texts
from crestline.llm.spans import remove_byte_spans, merge_spans

BLOCK_BYTES = 256 * 1024

_BLOCKS_PER_GROUP = 4
_WINDOWS_PER_SEGMENT = 1024
_POSITION_BITS = 16


def remove_repeated_passages(
    docs: DataFrame, *, min_bytes: int = 400, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` that occurs more than once in the corpus.

    Texts are compared as UTF-8 bytes. Matches may overlap or occur within the same document, but
    never cross a document boundary. All occurrences are removed. Returns one row per input row:
    ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (``start``, exclusive ``end``) and the
    ``kept`` bytes, which may contain partial characters. Nothing is removed from null, empty or
    short texts. A duplicate row counts as another occurrence of its text. ``block_bytes`` only
    limits per-task memory.

    Texts are never truncated. Extra columns and rows with a null id are ignored, and empty input
    returns no rows.
    """
    if not 2 <= min_bytes < 1 << (_POSITION_BITS - 1):
        raise ValueError(
            f"min_bytes must be from 2 to {(1 << (_POSITION_BITS - 1)) - 1}."
        )
    texts = (
        select_texts(docs, "binary").toDF("owner", "text").withColumn("weight", lit(1))
    )
    spans = _find_repeated_spans(texts, min_bytes, max(min_bytes // 4, 1), block_bytes)
    return remove_byte_spans(
        docs, merge_spans(spans.withColumnRenamed("owner", "doc_id"))
    )


def _find_repeated_spans(
    texts: DataFrame, length: int, width: int, block_bytes: int
) -> DataFrame:
    """Return ``(owner, start, end)`` spans covering the repeated windows in weighted ``texts``."""
    segments = checkpoint_rows(_find_shared_segments(texts, length, width))
    distinct_segments = checkpoint_rows(_extract_distinct_segments(segments, texts))
    anchor_sizes = distinct_segments.groupBy("anchor").agg(
        F.sum(F.length("text")).alias("load")
    )
    total_bytes, max_anchor_bytes = anchor_sizes.agg(
        F.sum("load"), F.max("load")
    ).first()

    if width < length and (max_anchor_bytes or 0) > _BLOCKS_PER_GROUP * block_bytes:
        skewed_anchors = checkpoint_rows(
            anchor_sizes.filter(col("load") > _BLOCKS_PER_GROUP * block_bytes)
        )
        matches = _search(
            distinct_segments.join(skewed_anchors, "anchor", "left_anti"),
            length,
            total_bytes,
            block_bytes,
        )
        skewed_segments = distinct_segments.join(
            skewed_anchors, "anchor", "left_semi"
        ).drop("anchor")
        next_width = length - (length - width) // 4
        matches = matches.union(
            _find_repeated_spans(
                checkpoint_rows(skewed_segments), length, next_width, block_bytes
            )
        )
    else:
        matches = _search(distinct_segments, length, total_bytes or 0, block_bytes)

    matches = checkpoint_rows(matches).toDF("digest", "first", "last")
    return segments.join(matches, "digest").select(
        "owner",
        (col("start") + col("first")).alias("start"),
        (col("start") + col("last")).alias("end"),
    )


def _find_shared_segments(texts: DataFrame, length: int, width: int) -> DataFrame:
    """Return the positions and digests of segments whose anchor occurs more than once."""
    schema = (
        f"owner {dict(texts.dtypes)['owner']}, weight int, start int, size int, "
        "anchor bigint, anchor_count int, digest binary"
    )
    eligible_texts = repartition_if_small(texts.filter(F.length("text") >= length))
    segments = checkpoint_rows(
        map_text_batches(
            eligible_texts, partial(_segment_batch, length=length, width=width), schema
        )
    )
    shared_anchors = (
        segments.groupBy("anchor")
        .agg(F.sum(col("weight") * col("anchor_count")).alias("occurrences"))
        .filter(col("occurrences") > 1)
        .select("anchor")
    )
    return segments.join(checkpoint_rows(shared_anchors), "anchor", "left_semi").drop(
        "anchor_count"
    )


def _extract_distinct_segments(segments: DataFrame, texts: DataFrame) -> DataFrame:
    """Deduplicate segments and extract their text, using the digest as the ``owner``.

    Weights are capped at 2, which stands for two or more occurrences.
    """
    distinct_segments = (
        segments.groupBy("digest", "anchor", "size")
        .agg(
            F.sum("weight").alias("copies"),
            F.min(struct("owner", "start")).alias("place"),
        )
        .select("digest", "anchor", "size", "copies", "place.*")
    )
    return texts.join(distinct_segments, "owner").select(
        "anchor",
        col("digest").alias("owner"),
        substr("text", col("start") + 1, "size").alias("text"),
        least("copies", lit(2)).cast("int").alias("weight"),
    )


def _segment_batch(rows: pa.RecordBatch, length: int, width: int) -> dict:
    data, offsets = flatten_bytes(rows["text"])
    change_offsets, hashes = _find_anchor_changes(data, length, width)

    # Split wherever the anchor position changes, dropping windows that cross a text boundary.
    window_stops = offsets[1:] - length + 1
    boundaries = np.union1d(
        change_offsets, np.concatenate([offsets[:-1], window_stops])
    )
    row_idx = np.searchsorted(offsets, boundaries, side="right") - 1
    valid_idx = np.flatnonzero(boundaries < window_stops[row_idx])
    starts = boundaries[valid_idx]
    ends = boundaries[valid_idx + 1]
    row_idx = row_idx[valid_idx]
    anchors = hashes[np.searchsorted(change_offsets, starts, side="right") - 1]

    # Merge runs of equal anchors: in periodic text the position keeps changing but not the value.
    run_offsets = find_run_offsets(
        row_idx, anchors, (starts - offsets[row_idx]) // _WINDOWS_PER_SEGMENT
    )
    first_idx = run_offsets[:-1]
    last_idx = run_offsets[1:] - 1
    starts = starts[first_idx]
    ends = ends[last_idx] + length - 1
    row_idx = row_idx[first_idx]
    view = memoryview(data)
    spans = zip(starts.tolist(), ends.tolist(), strict=True)
    return {
        "owner": rows["owner"].take(row_idx),
        "weight": rows["weight"].take(row_idx),
        "start": (starts - offsets[row_idx]).astype(np.int32),
        "size": (ends - starts).astype(np.int32),
        "anchor": anchors[first_idx].view(np.int64),
        "anchor_count": np.diff(run_offsets).astype(np.int32),
        "digest": pa.array(
            [xxhash.xxh3_128_digest(view[a:b]) for a, b in spans], pa.binary()
        ),
    }


def _find_anchor_changes(
    data: np.ndarray, length: int, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets where the anchor position changes, and the new anchor hashes."""
    chunk_size = 1 << (_POSITION_BITS - 1)
    position_mask = np.uint64((1 << _POSITION_BITS) - 1)
    change_offsets = []
    anchor_hashes = []
    prev_position = -1
    for chunk_start in range(0, len(data) - length + 1, chunk_size):
        symbols = data[chunk_start : chunk_start + chunk_size + length - 1].astype(
            np.uint64
        )
        hashes = extend_hashes(
            _reduce_sliding_windows(symbols, width, _combine_hashes), np.uint64(1)
        )
        packed_keys = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
        min_keys = _reduce_sliding_windows(
            packed_keys, length - width + 1, lambda a, b, _: np.minimum(a, b)
        )
        positions = (min_keys & position_mask).view(np.int64)
        change_idx = np.flatnonzero(
            np.diff(positions, prepend=prev_position - chunk_start) != 0
        )
        change_offsets.append(change_idx + chunk_start)
        anchor_hashes.append(hashes[positions[change_idx]])
        prev_position = positions[-1] + chunk_start
    return np.concatenate(change_offsets), np.concatenate(anchor_hashes)


def _reduce_sliding_windows(
    values: np.ndarray, width: int, combine: Callable
) -> np.ndarray:
    """Reduce each window of ``width`` values by doubling. The last two halves may overlap."""
    covered = 1
    while covered < width:
        shift = min(covered, width - covered)
        values = combine(values[:-shift], values[shift:], covered)
        covered += shift
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray, covered: int) -> np.ndarray:
    return left * np.uint64(pow(0x100000001B3, covered, 1 << 64)) + right


def _search(
    segments: DataFrame, length: int, total_bytes: int, block_bytes: int
) -> DataFrame:
    """Hash-partition segments by anchor into groups of a few blocks, then search each block."""
    num_groups = total_bytes // (_BLOCKS_PER_GROUP * block_bytes) + 1
    grouped = segments.withColumn("group", pmod(xxhash64("anchor"), lit(num_groups)))
    search_fn = partial(_search_group, length=length, block_bytes=block_bytes)
    return map_groups(grouped, ["group"], search_fn, "owner binary, start int, end int")


def _search_group(segments: pa.Table, length: int, block_bytes: int) -> pa.Table:
    segments = segments.sort_by("anchor")
    anchor_offsets = find_run_offsets(segments["anchor"].to_numpy())
    byte_offsets = lengths_to_offsets(pc.binary_length(segments["text"]).to_numpy())[
        anchor_offsets[:-1]
    ]
    block_ranges = pairwise(
        anchor_offsets[find_run_offsets(byte_offsets // block_bytes)]
    )
    return pa.concat_tables(
        _search_block(segments[a:b], length) for a, b in block_ranges
    )


def _search_block(segments: pa.Table, length: int) -> pa.Table:
    data, offsets = flatten_bytes(segments["text"].combine_chunks())
    window_counts = np.maximum(np.diff(offsets) - length + 1, 0)
    weights = np.zeros(len(data), np.int8)
    weights[concat_ranges(offsets[:-1], window_counts)] = np.repeat(
        segments["weight"].to_numpy(), window_counts
    )

    run_boundaries = np.flatnonzero(
        np.diff(bwt.find_repeated_starts(data, weights, length), prepend=False)
    )
    starts = run_boundaries[::2]
    ends = run_boundaries[1::2] + length - 1
    row_idx = np.searchsorted(offsets, starts, side="right") - 1
    return pa.table(
        {
            "owner": segments["owner"].take(row_idx),
            "start": (starts - offsets[row_idx]).astype(np.int32),
            "end": (ends - offsets[row_idx]).astype(np.int32),
        }
    )
