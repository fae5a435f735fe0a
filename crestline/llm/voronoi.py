"""Pivot partitioning for a Jaccard similarity self-join, applied recursively within a task.

The algorithm follows Jacox and Samet, "Metric Space Similarity Joins" (2008), and Silva and Reed,
"Exploiting MapReduce-based Similarity Joins" (2012). Two sets are *linked* if their similarity
meets the threshold. A *region* holds primary members and replicas (flagged by ``is_guest``), and
must connect every linked pair with at least one primary member. Each step compares all members
with a few primary members, the pivots, which resolves every pair involving a pivot. The remaining
primary members are assigned to the Voronoi cell of their nearest pivot, and any member close enough
to another cell to have a match there is replicated to it.

Each cell is split in two. Its *core* is linked to the pivot and is therefore already connected;
only replicas from another component still need to be compared with it. This keeps the cost linear
for a large group of near-duplicates. The rest of the cell is its *shell*.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from crestline.llm.batches import lengths_to_offsets

PIVOTS = 16

# Widen distance windows by this tolerance to absorb rounding error. Links use exact integer math.
_ROUNDING = 1e-9


@dataclass(frozen=True)
class Region:
    """A partition's set indices, its replica mask, and whether its primaries are connected."""

    members: np.ndarray
    is_guest: np.ndarray
    connected: bool

    def is_open(self) -> bool:
        """Return whether any pair still needs to be compared."""
        num_replicas = np.count_nonzero(self.is_guest)
        num_primaries = len(self.members) - num_replicas
        return num_primaries > 0 and (
            num_replicas > 0 or (num_primaries > 1 and not self.connected)
        )


def join_region(sets: pa.ListArray, region: Region, threshold: Fraction) -> np.ndarray:
    """Return enough linked index pairs to preserve the connected components of ``region``."""
    rng = np.random.default_rng(0)
    links = [np.empty((0, 2), np.int64)]
    pending = [region] if region.is_open() else []
    while pending:
        region = pending.pop()
        order = np.lexsort((rng.random(len(region.members)), region.is_guest))
        num_primaries = np.count_nonzero(~region.is_guest)
        shuffled = Region(
            region.members[order], region.is_guest[order], region.connected
        )
        split = PivotSplit(sets, shuffled, min(PIVOTS, num_primaries), threshold)
        links.append(split.links())
        if num_primaries > PIVOTS:
            pending += [cell for cell in split.cells() if cell.is_open()]
    return np.concatenate(links)


def sum_neighbour_weights(
    sets: pa.ListArray,
    candidates: pa.ListArray,
    weights: np.ndarray,
    threshold: Fraction,
) -> np.ndarray:
    """For each of ``sets``, sum the ``weights`` of the ``candidates`` linked to it."""
    totals = np.zeros(len(sets), np.int64)
    for start in range(0, len(sets), PIVOTS):
        pivots = sets.slice(start, PIVOTS)
        intersection_sizes, union_sizes = _overlaps(
            pa.concat_arrays([pivots, candidates]), len(pivots)
        )
        linked = (
            intersection_sizes * threshold.denominator
            >= union_sizes * threshold.numerator
        )
        totals[start : start + PIVOTS] = weights @ linked[len(pivots) :]
    return totals


class PivotSplit:
    """A region partitioned around its first ``pivots`` members, which must be primaries."""

    def __init__(
        self, sets: pa.ListArray, region: Region, pivots: int, threshold: Fraction
    ):
        self._region, self._pivots = region, pivots
        self._reach = 2 * float(1 - threshold) + _ROUNDING
        intersection_sizes, union_sizes = _overlaps(sets.take(region.members), pivots)
        self._distances = 1 - intersection_sizes / union_sizes
        self._linked = (
            intersection_sizes * threshold.denominator
            >= union_sizes * threshold.numerator
        )
        self._together = _transitive_closure(self._linked[:pivots])

    def links(self) -> np.ndarray:
        """Return the links among pivots, plus one per member and pivot component it matches."""
        redundant = self._linked @ np.triu(self._together, 1)
        redundant[: self._pivots] = ~np.tri(self._pivots, k=-1, dtype=bool)
        return self._region.members[np.argwhere(self._linked & ~redundant)]

    def cells(self, parts: int = 1) -> Iterator[Region]:
        """Yield all cores, then all shells, each split round-robin into ``parts`` regions.

        Empty regions are included. A primary member is replicated only to regions before its own,
        so no pair is compared twice.
        """
        non_pivots = slice(self._pivots, None)
        members = self._region.members[non_pivots]
        is_replica = self._region.is_guest[non_pivots]
        distances = self._distances[non_pivots]
        linked = self._linked[non_pivots]
        same_component = linked @ self._together

        # By the triangle inequality, a match's nearest pivot is at most two radii further away than
        # the member's own, and the pivot of a match in a core is at most two radii away.
        near_shell = distances - distances.min(axis=1, keepdims=True) <= self._reach
        near_core = (distances <= self._reach) & ~same_component
        in_window = np.hstack([near_core, near_shell])

        cell = distances.argmin(axis=1) + np.where(linked.any(axis=1), 0, self._pivots)
        primary_region = np.where(
            is_replica, -1, cell * parts + np.arange(len(members)) % parts
        )
        for index in range(2 * self._pivots * parts):
            if self._region.connected:
                can_replicate = is_replica & ~linked.any(axis=1)
            else:
                can_replicate = is_replica | (primary_region > index)
            in_region = (primary_region == index) | (
                can_replicate & in_window[:, index // parts]
            )
            connected = self._region.connected or index < self._pivots * parts
            yield Region(
                members[in_region], primary_region[in_region] != index, connected
            )


def _overlaps(sets: pa.ListArray, pivots: int) -> tuple[np.ndarray, np.ndarray]:
    """Return every set's intersection and union sizes with each of the first ``pivots`` sets."""
    sizes = sets.value_lengths().to_numpy().astype(np.int64)
    offsets = lengths_to_offsets(sizes)
    encoded = sets.flatten().dictionary_encode()
    items = encoded.indices.to_numpy()
    intersection_sizes = np.empty((len(sets), pivots), np.int64)
    for pivot in range(pivots):
        in_pivot = np.zeros(len(encoded.dictionary), np.int32)
        in_pivot[items[offsets[pivot] : offsets[pivot + 1]]] = 1
        intersection_sizes[:, pivot] = np.add.reduceat(
            in_pivot.take(items), offsets[:-1], dtype=np.int32
        )
    return intersection_sizes, sizes[:, None] + sizes[:pivots] - intersection_sizes


def _transitive_closure(linked: np.ndarray) -> np.ndarray:
    """Return the reachability matrix of an adjacency matrix whose diagonal is true."""
    for _ in range(len(linked).bit_length()):
        linked = linked @ linked
    return linked
