"""Pack document pieces into training sequences using best-fit decreasing.

Follows Ding et al., "Fewer Truncations Improve Language Modeling" (2024): pieces are processed in
descending order of length, and each is assigned to the open sequence with the smallest remaining
capacity that fits it. A segment tree over the remaining capacities makes this lookup logarithmic.

Pieces of equal length are interchangeable, as are sequences with equal remaining capacity, so the
algorithm only needs a histogram of piece lengths and can assign whole runs at once. The resulting
plan is equivalent to a single best-fit pass over the entire corpus, regardless of its size. Spark
then ranks the pieces within each length and joins them to the plan.
"""

from collections import deque
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from crestline.llm.corpus import checkpoint_rows

SEQUENCE_TOKENS = 2048

_NUM_SALTS = 256


class PackingRun(NamedTuple):
    """A run of equal-length pieces assigned to consecutive sequences, ``per_sequence`` to each."""

    length: int
    first_rank: int
    pieces: int
    per_sequence: int
    first_sequence: int
    first_offset: int


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, both zero-based and without gaps.

    ``pieces`` must have a ``length`` between 1 and ``capacity``; null or out-of-range lengths raise
    ``ValueError``. Input columns are preserved, except that existing ``sequence_id`` and ``offset``
    columns are replaced. Duplicate rows are packed like any others, and pieces of equal length are
    ordered by their remaining columns.
    """
    columns = [name for name in pieces.columns if name not in ("sequence_id", "offset")]
    checkpointed = checkpoint_rows(
        pieces.select("length", struct(*columns).alias("piece"))
    )
    length_counts = dict(
        checkpointed.groupBy("length").count().limit(capacity + 1).collect()
    )
    if not all(length and 0 < length <= capacity for length in length_counts):
        raise ValueError(f"Every piece needs a length from 1 to {capacity}.")

    runs = list(plan_best_fit_runs(length_counts, capacity))
    plan_columns = {
        name: pa.array([getattr(run, name) for run in runs], pa.int64())
        for name in PackingRun._fields
    }
    plan = broadcast(pieces.sparkSession.createDataFrame(pa.table(plan_columns)))
    return (
        _with_rank(checkpointed)
        .join(plan, "length")
        .withColumn("place", col("rank") - col("first_rank"))
        .filter(col("place").between(0, col("pieces") - 1))
        .selectExpr(
            "piece.*",
            "first_sequence + place DIV per_sequence AS sequence_id",
            "first_offset + place % per_sequence * length AS offset",
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``doc_ids``, ``lengths`` and concatenated ``ids``."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
        )
    )


def plan_best_fit_runs(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[PackingRun]:
    """Yield the best-fit decreasing packing runs for a histogram of piece lengths.

    Each length adds at most two ranges of sequences, and each range holds fewer than
    ``sqrt(2 * capacity)`` distinct lengths. The bound on the number of runs therefore depends only
    on ``capacity``: at most 262,144 for 2,048 tokens, and a few thousand in practice.
    """
    open_sequences = CapacitySegmentTree(capacity)
    num_sequences = 0
    for length in sorted(length_counts, reverse=True):
        rank = 0
        while unassigned := length_counts[length] - rank:
            free_capacity = open_sequences.tightest(length) or capacity
            per_sequence = min(free_capacity // length, unassigned)
            if free_capacity < capacity:
                sequence_ids = open_sequences.take(
                    free_capacity, unassigned // per_sequence
                )
            else:
                sequence_ids = range(
                    num_sequences,
                    num_sequences := num_sequences + unassigned // per_sequence,
                )
            yield PackingRun(
                length,
                rank,
                per_sequence * len(sequence_ids),
                per_sequence,
                sequence_ids.start,
                capacity - free_capacity,
            )
            rank += per_sequence * len(sequence_ids)
            open_sequences.put(free_capacity - per_sequence * length, sequence_ids)


class CapacitySegmentTree:
    """A max segment tree that indexes open sequences by remaining capacity."""

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._greatest = [0] * (2 * self._leaves)
        self._sequences: dict[int, deque[range]] = {}

    def tightest(self, length: int) -> int | None:
        """Return the smallest remaining capacity that fits ``length``, or None if none does."""
        if self._greatest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._greatest[2 * node] < length)
        return node - self._leaves

    def put(self, free_capacity: int, sequence_ids: range) -> None:
        """Add a range of sequences that each have ``free_capacity`` tokens remaining."""
        self._sequences.setdefault(free_capacity, deque()).append(sequence_ids)
        self._set(free_capacity, free_capacity)

    def take(self, free_capacity: int, max_count: int) -> range:
        """Remove and return up to ``max_count`` consecutive sequences with ``free_capacity``."""
        queue = self._sequences[free_capacity]
        sequence_ids = queue.popleft()
        if sequence_ids[max_count:]:
            queue.appendleft(sequence_ids[max_count:])
        elif not queue:
            self._set(free_capacity, 0)
        return sequence_ids[:max_count]

    def _set(self, free_capacity: int, value: int) -> None:
        node = self._leaves + free_capacity
        self._greatest[node] = value
        while node := node // 2:
            self._greatest[node] = max(self._greatest[2 * node : 2 * node + 2])


def _with_rank(pieces: DataFrame) -> DataFrame:
    """Add a zero-based rank within each length, salting the key because lengths may be skewed."""
    salted = pieces.withColumn("salt", pmod(xxhash64("piece"), lit(_NUM_SALTS)))
    salt_window = Window.partitionBy("length").orderBy("salt")
    salt_offsets = (
        salted.groupBy("length", "salt")
        .count()
        .select(
            "length",
            "salt",
            (F.sum("count").over(salt_window) - col("count")).alias("before"),
        )
    )
    local_rank = (
        row_number().over(Window.partitionBy("length", "salt").orderBy("piece")) - 1
    )
    return salted.join(salt_offsets, ["length", "salt"]).select(
        "length", "piece", (col("before") + local_rank).alias("rank")
    )
