"""Helpers for running NumPy and Arrow code on text in Spark tasks, a few megabytes at a time."""

import os
import string
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path
from typing import Any, Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

SLICE_BYTES = 1024 * 1024
WHITESPACE = b" \t\n\v\f\r"

_LOWER_ASCII = bytes.maketrans(
    string.ascii_uppercase.encode(), string.ascii_lowercase.encode()
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

Built = TypeVar("Built")
_worker_model_cache: dict[str, Any] = {}


class WorkerCachedModel(Generic[Built]):
    """A model that each Python worker builds once from a broadcast ``source``.

    Each worker caches one model at a time, which bounds memory use in long sessions.
    """

    def __init__(
        self, spark: SparkSession, build_model: Callable[[Any], Built], source: Any
    ) -> None:
        self._key = uuid.uuid4().hex
        self._build = build_model
        self._source = spark.sparkContext.broadcast(source)

    def get(self) -> Built:
        """Return the cached model, building it on a cache miss."""
        if self._key not in _worker_model_cache:
            _worker_model_cache.clear()
            _worker_model_cache[self._key] = self._build(self._source.value)
        return _worker_model_cache[self._key]


def map_text_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], dict[str, Any]],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to slices of the Arrow batches of ``df`` to produce the result columns.

    Rows are never split. A slice has at most ``slice_bytes`` of ``text``, excluding its last row.
    """

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.binary_length(batch["text"]).to_numpy()
            for start, end in pairwise(
                find_run_offsets(lengths_to_offsets(lengths)[:-1] // slice_bytes)
            ):
                yield pa.record_batch(func(batch.slice(start, end - start)))
        pa.default_memory_pool().release_unused()

    _add_library_to_worker_path(df.sparkSession)
    return df.mapInArrow(process_batches, schema)


def map_groups(
    df: DataFrame, keys: list[str], func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``func`` to each group of ``df``. The caller must bound the group size."""
    _add_library_to_worker_path(df.sparkSession)
    # Repartition by all keys, or Spark may reuse a partitioning on a single, possibly skewed key.
    groups = df.repartition(*keys).groupBy(*keys)
    return groups.applyInArrow(lambda group: func(group), schema)


def _add_library_to_worker_path(spark: SparkSession) -> None:
    """Add this library to the ``PYTHONPATH`` of local workers; clusters use ``--py-files``."""
    context = spark.sparkContext
    library_root = str(Path(__file__).resolve().parents[2])
    python_paths = context.environment.get("PYTHONPATH", "").split(os.pathsep)
    if context.master.startswith("local") and library_root not in python_paths:
        context.environment["PYTHONPATH"] = os.pathsep.join(
            filter(None, [*python_paths, library_root])
        )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets delimiting the runs in which all ``columns`` are constant."""
    is_boundary = np.zeros(len(columns[0]) + 1, dtype=bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of ``texts`` and the offsets delimiting each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_bytes(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``data`` at ``offsets`` into an Arrow binary array without copying the bytes."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_python_list(strings: pa.Array) -> list:
    """Convert a string or binary array to a Python list, many times faster than ``to_pylist``."""
    return strings.to_numpy(zero_copy_only=False).tolist()


def dictionary_encode(strings: pa.Array) -> tuple[list, np.ndarray]:
    """Return the distinct values of ``strings`` and each element's index into them."""
    encoded = strings.dictionary_encode()
    return to_python_list(encoded.dictionary), encoded.indices.to_numpy()


def build_list_array(values: Any, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def extend_hashes(hashes: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Return the updated 64-bit hashes after appending one item to each sequence."""
    mixed = (hashes + items) * _HASH_MULTIPLIER
    return mixed ^ (mixed >> np.uint64(29))


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, with their offsets."""

    values: pa.Array
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, separators: bytes, lower: bool = True) -> "Words":
        """Split ``texts`` on any byte in ``separators``, lowercasing ASCII if ``lower`` is set.

        ``starts`` and ``ends`` are each word's byte offsets in ``flatten_bytes(texts)``, and
        ``bounds`` holds the word indices that delimit each text.
        """
        data, text_offsets = flatten_bytes(texts)
        raw = data.tobytes()
        is_word_byte = np.frombuffer(
            raw.translate(bytes(b not in separators for b in range(256))), bool
        )
        continues_word = np.zeros(len(raw) + 1, dtype=bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        word_bytes = raw.translate(_LOWER_ASCII if lower else None, separators)
        values = split_bytes(word_bytes, lengths_to_offsets(ends - starts))
        return cls(values, starts, ends, np.searchsorted(starts, text_offsets))
