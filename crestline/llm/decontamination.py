"""Detect and remove benchmark contamination in training documents.

Word n-grams from the benchmark items are broadcast as a set of hashes. Each sliding window of words
in a document is hashed and looked up, and candidate matches are verified word by word to rule out
hash collisions. The search does not require shuffling documents. A benchmark too large for one
broadcast is split into smaller partitions, and the documents are scanned once per partition.
"""

from collections import defaultdict
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    coalesce,
    col,
    collect_set,
    count,
    flatten,
    inline,
    lit,
    pmod,
    size,
    xxhash64,
)

from crestline.llm.batches import (
    WorkerCachedModel,
    Words,
    dictionary_encode,
    extend_hashes,
    flatten_bytes,
    map_text_batches,
    concat_ranges,
    to_python_list,
)
from crestline.llm.corpus import (
    repartition_if_small,
    checkpoint_rows,
    select_texts,
    exclude_documents,
)
from crestline.llm.spans import SPANS_SCHEMA, merge_spans, strip_spans, with_spans

WINDOW_WORDS = 10
BROADCAST_TEXT_BYTES = 8 * 1024 * 1024

# Words are runs of ASCII letters, digits and non-ASCII characters.
SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_FILTER_BITS = 24


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_TEXT_BYTES,
) -> DataFrame:
    """Find document spans that match a window of a ``benchmark`` item (``item_id``, ``text``).

    Matching is ASCII case-insensitive and treats punctuation as a word separator. A window is
    ``window_words`` consecutive words of an item, or the entire item if it is shorter.

    Returns one row per input row with ``doc_id``, ``n_words``, the merged ``spans`` of matched
    words (``start``, exclusive ``end``) and the distinct matched ``item_ids`` as sorted strings.
    Documents and items with null or empty text never match. Items with a null ID contribute to
    ``spans`` but are omitted from ``item_ids``. ``broadcast_bytes`` limits the size of the item
    text per broadcast and does not affect the result.

    Texts are never truncated. Extra columns and documents with a null ID are ignored, and empty
    input returns no rows.
    """
    if window_words < 1:
        raise ValueError("window_words must be at least 1.")
    texts = repartition_if_small(select_texts(docs, "binary"))
    schema = (
        f"doc_id bigint, n_words bigint, spans {SPANS_SCHEMA}, item_ids array<string>"
    )
    build_index = partial(WindowIndex, width=window_words)
    scans = []
    for partition in _partition_benchmark(benchmark, broadcast_bytes):
        cached_index = WorkerCachedModel(
            docs.sparkSession, build_index, partition.toArrow()
        )
        scans.append(
            map_text_batches(texts, partial(_scan_batch, windows=cached_index), schema)
        )
    return scans[0] if len(scans) == 1 else _merge_scans(scans)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop documents with a benchmark match. ``options`` are passed to ``find_contamination``."""
    matches = find_contamination(docs, benchmark, **options)
    return exclude_documents(docs, matches.filter(size("spans") > 0))


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Return ``doc_id`` and ``text`` for each row, with contaminated spans removed.

    Each span runs from the start of its first matched word to the end of its last.
    """
    matches = find_contamination(docs, benchmark, **options).filter(size("spans") > 0)
    annotated = with_spans(docs, matches.dropDuplicates(["doc_id"]))
    return map_text_batches(
        annotated, _remove_word_spans, "doc_id bigint, text binary"
    ).withColumn("text", col("text").cast("string"))


class WindowIndex:
    """Hash index of benchmark item windows, with word IDs for verifying candidate matches."""

    def __init__(self, items: pa.Table, width: int) -> None:
        words = Words.split(items["text"].combine_chunks(), SEPARATORS)
        vocabulary, indices = dictionary_encode(words.values)
        self._number_of = {word: word_id for word_id, word in enumerate(vocabulary, 1)}
        self._words = indices.astype(np.uint64) + np.uint64(1)
        self.item_ids = to_python_list(items["item_id"].combine_chunks())

        word_counts = np.diff(words.bounds)
        window_counts = np.maximum(word_counts - width + 1, np.sign(word_counts))
        item_idx = np.repeat(np.arange(len(items)), window_counts)
        starts = concat_ranges(words.bounds[:-1], window_counts)
        lengths = np.minimum(word_counts, width)[item_idx]
        hashes = np.zeros(len(starts), np.uint64)
        for offset in range(width):
            active = offset < lengths
            hashes[active] = extend_hashes(
                hashes[active], self._words[starts[active] + offset]
            )

        self._maybe = np.zeros(1 << _FILTER_BITS, dtype=bool)
        self._maybe[hashes >> np.uint64(64 - _FILTER_BITS)] = True
        self._by_length = {}
        for length in np.unique(lengths).tolist():
            entries = np.flatnonzero(lengths == length)
            entries = entries[np.argsort(hashes[entries], kind="stable")]
            # Deduplicate repeated windows within an item; one index entry is sufficient.
            is_duplicate = np.zeros(len(entries), dtype=bool)
            is_duplicate[1:] = item_idx[entries[1:]] == item_idx[entries[:-1]]
            is_duplicate[1:] &= self._equal(
                self._words, starts[entries[1:]], starts[entries[:-1]], length
            )
            entries = entries[~is_duplicate]
            self._by_length[length] = (
                hashes[entries],
                starts[entries],
                item_idx[entries],
            )

    def occurrences(self, words: Words) -> list[list[int]]:
        """Return sorted, verified matches as ``[document index, start, end, item index]``.

        ``start`` and the exclusive ``end`` are word offsets within the document.
        """
        vocabulary, indices = dictionary_encode(words.values)
        vocabulary_ids = [self._number_of.get(word, 0) for word in vocabulary]
        word_ids = np.array(vocabulary_ids, np.uint64)[indices]
        matches, hashes = [], np.zeros(len(word_ids) + 1, np.uint64)
        for length in range(1, max(self._by_length, default=0) + 1):
            hashes = extend_hashes(hashes[:-1], word_ids[length - 1 :])
            if length not in self._by_length:
                continue
            item_hashes, item_starts, item_idx = self._by_length[length]
            starts = np.flatnonzero(self._maybe[hashes >> np.uint64(64 - _FILTER_BITS)])
            left, right = (
                np.searchsorted(item_hashes, hashes[starts], side)
                for side in ("left", "right")
            )
            starts, entries = np.repeat(starts, right - left), concat_ranges(
                left, right - left
            )
            doc_idx = np.searchsorted(words.bounds, starts, side="right") - 1
            is_match = self._equal(word_ids, starts, item_starts[entries], length)
            is_match &= starts + length <= words.bounds[doc_idx + 1]
            offsets = starts - words.bounds[doc_idx]
            matches += np.column_stack(
                [doc_idx, offsets, offsets + length, item_idx[entries]]
            )[is_match].tolist()
        return sorted(matches)

    def _equal(
        self,
        word_ids: np.ndarray,
        starts: np.ndarray,
        item_starts: np.ndarray,
        length: int,
    ) -> np.ndarray:
        is_equal = np.ones(len(starts), dtype=bool)
        for offset in range(length):
            is_equal &= word_ids[starts + offset] == self._words[item_starts + offset]
        return is_equal


def _partition_benchmark(benchmark: DataFrame, limit: int) -> list[DataFrame]:
    """Hash-partition the items until each partition fits in ``limit`` bytes or has one item."""
    items = benchmark.filter(col("text").isNotNull()).select(
        col("item_id").cast("string"), col("text").cast("binary")
    )
    size_expr = F.sum(F.length("text") + coalesce(F.length("item_id"), lit(0)) + 8)
    partitions, pending = [], [(items.distinct(), 0)]
    while pending:
        partition, depth = pending.pop()
        item_count, total_bytes = partition.agg(count("*"), size_expr).first()
        if item_count <= 1 or total_bytes <= limit:
            partitions.append(partition)
            continue
        num_buckets = min(total_bytes // limit + 1, item_count)
        bucket = pmod(xxhash64("item_id", "text", lit(depth)), lit(num_buckets))
        pending += [
            (partition.filter(bucket == index), depth + 1)
            for index in range(num_buckets)
        ]
    return partitions


def _scan_batch(rows: pa.RecordBatch, windows: WorkerCachedModel) -> dict:
    words = Words.split(rows["text"], SEPARATORS)
    window_index = windows.get()
    spans = defaultdict(list)
    matched_items = defaultdict(set)
    for doc_idx, start, end, item_idx in window_index.occurrences(words):
        matched_items[doc_idx].add(window_index.item_ids[item_idx])
        if spans[doc_idx] and start <= spans[doc_idx][-1]["end"]:
            spans[doc_idx][-1]["end"] = max(end, spans[doc_idx][-1]["end"])
        else:
            spans[doc_idx].append({"start": start, "end": end})
    span_type = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
    item_ids = [sorted(matched_items[doc_idx] - {None}) for doc_idx in range(len(rows))]
    return {
        "doc_id": rows["doc_id"],
        "n_words": np.diff(words.bounds),
        "spans": pa.array([spans[doc_idx] for doc_idx in range(len(rows))], span_type),
        "item_ids": pa.array(item_ids, pa.list_(pa.string())),
    }


def _merge_scans(scans: list[DataFrame]) -> DataFrame:
    first_scan = checkpoint_rows(scans[0])
    matches = checkpoint_rows(
        reduce(DataFrame.union, [first_scan, *scans[1:]]).filter(size("spans") > 0)
    )
    spans = merge_spans(matches.select("doc_id", inline("spans")))
    item_ids = array_sort(array_distinct(flatten(collect_set("item_ids"))))
    merged = spans.join(
        matches.groupBy("doc_id").agg(item_ids.alias("item_ids")), "doc_id"
    )
    return (
        first_scan.select("doc_id", "n_words")
        .join(merged, "doc_id", "left")
        .withColumns({name: coalesce(name, array()) for name in ("spans", "item_ids")})
    )


def _remove_word_spans(rows: pa.RecordBatch) -> dict:
    words, (data, byte_offsets) = Words.split(rows["text"], SEPARATORS), flatten_bytes(
        rows["text"]
    )
    cleaned_texts = []
    for (doc_start, doc_end), word_offset, spans in zip(
        pairwise(byte_offsets),
        words.bounds[:-1],
        rows["spans"].to_pylist(),
        strict=True,
    ):
        starts = [
            words.starts[word_offset + span["start"]] - doc_start for span in spans
        ]
        ends = [words.ends[word_offset + span["end"] - 1] - doc_start for span in spans]
        cleaned_texts.append(
            strip_spans(data[doc_start:doc_end].tobytes(), starts, ends)
        )
    return {"doc_id": rows["doc_id"], "text": pa.array(cleaned_texts, pa.binary())}
