"""Bit-parallel lower bound on the edit distance from one line to 60 others, using Spark built-ins.

The longer line of a pair, the *probe line*, is split into segments. The *keys* of a string are its
single-character deletion variants. An unedited segment has all of its keys in the other line, the
*indexed line*, and a segment with one edit has at least one (Mor and Fraenkel, 1982). Any other
segment requires at least two edits. Relative to the midpoints of the lines, a segment shifts by at
most half the edit count, so a key only matches within its *zone*, a positional bucket of the line.

Indexed lines are grouped into *panels*. Each panel has a hash table of bitmasks in which every line
sets its own bit for each of its keys, so one lookup covers the whole panel. Hash collisions can
only lower the bound.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_or,
    ceil,
    col,
    collect_list,
    concat,
    conv,
    explode,
    explode_outer,
    expr,
    flatten,
    floor,
    greatest,
    least,
    length,
    lit,
    log2,
    octet_length,
    posexplode,
    sequence,
    shiftleft,
    shiftright,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from crestline.operators.projection import compute_once

# Each bigint packs five 12-bit counters. A segment adds at most two, and the high bit is reserved.
LINES_PER_PANEL = 60
_COUNTER_BITS = 12
_COUNTER_ONES = 0x001_001_001_001_001
_COUNTER_HIGH_BIT = 1 << (_COUNTER_BITS - 1)

# The hash tables are large, so force sort-based aggregation to build them one at a time.
TABLE_SETTINGS = {"spark.sql.execution.useObjectHashAggregateExec": "false"}

_SLOTS_PER_CHARACTER = 320
_MIN_SLOT_BITS = 16
_MAX_SLOT_BITS = 20
_PAGE_BITS = 4

# Keys near a boundary are inserted into both zones, so narrow zones cost more than they save.
_MIN_ZONE_WIDTH = 512

# Edit budget per segment for a matching pair, out of the two edits a segment can detect.
# The remainder is a margin for chance key matches.
_EDITS_PER_SEGMENT = 1.5
_MAX_SEGMENT_WIDTH = 7


def with_segments(
    lines: DataFrame, max_edits: Column, min_similarity: float
) -> DataFrame:
    """Add the columns used to find candidates within ``max_edits`` of each ``line``.

    ``codes`` encodes the line as one byte per character so it can be sliced at any offset. Each of
    the ``segments`` scores two if it may be unedited and one if it may have a single edit.
    ``needed`` is the minimum score for a candidate. It is 0 when the bound does not apply or
    ``max_edits`` is null.
    """
    width = _segment_width(min_similarity)
    codes = transform(split("line", ""), lambda char: F.char(F.ascii(char) % 128))
    is_ascii = octet_length("line") == length("line")
    codes = when(is_ascii, col("line")).otherwise(array_join(codes, ""))

    n_segments = floor(length("line") / width).cast("int")
    can_prune = (max_edits < 2 * n_segments) & (2 * n_segments < _COUNTER_HIGH_BIT)
    segments = transform(
        sequence(lit(0), n_segments - 1), lambda n: _pack_codes(n * width, width)
    )
    return lines.withColumn("codes", codes.cast("binary")).withColumns(
        {
            "segments": when(can_prune, segments).otherwise(
                array(lit(0).cast("bigint"))
            ),
            "needed": when(can_prune, 2 * n_segments - max_edits).otherwise(0),
        }
    )


def find_candidate_pairs(
    probe_lines: DataFrame, indexed_lines: DataFrame, min_similarity: float
) -> DataFrame:
    """Return each probe line's ``id`` with a ``panel`` and ``open``, a bitmask of its candidates.

    Both inputs must come from :func:`with_segments`, have a ``size`` column and be co-partitioned
    by the join key ``tile``. Lines in a tile share a ``scale``, roughly the size of its indexed
    lines. Dividing an indexed line's ``id`` by ``LINES_PER_PANEL`` gives its panel (quotient) and
    bit position (remainder); every panel must have a line at bit 0. An indexed line is always a
    candidate if it is within the probe line's edit limit and no longer than the probe line.
    """
    width = _segment_width(min_similarity)
    segments = (
        _build_hash_tables(indexed_lines, min_similarity)
        .join(_with_table_layout(probe_lines, min_similarity).hint("merge"), "tile")
        .select("*", posexplode("segments").alias("number", "segment"))
        .withColumn("zone", _zone_index(2 * width * col("number")))
    )
    lookups = {
        f"found{n}": col("table")[_hash_slot(_key(col("segment"), n))]
        for n in range(width)
    }
    masks = [col(name) for name in lookups]
    scored = segments.withColumns(lookups).withColumns(
        {
            "near": reduce(Column.bitwiseOR, masks),
            "intact": reduce(Column.bitwiseAND, masks),
        }
    )

    def build_candidate_mask(shift: int) -> Column:
        near, intact = (
            shiftright(name, shift).bitwiseAND(_COUNTER_ONES)
            for name in ("near", "intact")
        )
        biased_scores = (
            F.sum(near + intact) + (_COUNTER_HIGH_BIT - col("needed")) * _COUNTER_ONES
        )
        return shiftleft(
            shiftright(biased_scores, _COUNTER_BITS - 1).bitwiseAND(_COUNTER_ONES),
            shift,
        )

    return (
        scored.groupBy("tile", "panel", "id", "needed")
        .agg(
            reduce(
                Column.bitwiseOR, map(build_candidate_mask, range(_COUNTER_BITS))
            ).alias("open")
        )
        .filter(col("open") != 0)
        .select("id", "panel", "open")
    )


def _build_hash_tables(indexed_lines: DataFrame, min_similarity: float) -> DataFrame:
    """Build the hash ``table`` for each ``tile`` and ``panel`` from fixed-size pages of slots."""
    width = _segment_width(min_similarity)
    offset = col("at")
    page_slots = 1 << _PAGE_BITS
    # A panel's first line also emits one negative offset per page, so that every page exists.
    n_pages = when(
        col("id") % LINES_PER_PANEL == 0, shiftright("slots", _PAGE_BITS)
    ).otherwise(0)
    # A line that would overflow the counters is only probed by lines whose minimum score is 0.
    n_offsets = when(
        2 * floor(col("size") / width) < _COUNTER_HIGH_BIT, col("size")
    ).otherwise(1)
    max_edits = ceil(col("size") * (1 / min_similarity - 1))
    # Deleting an n-gram's first character gives the same key as deleting the next n-gram's last.
    zones = sequence(
        _zone_index(2 * (offset - 1) - max_edits), _zone_index(2 * offset + max_edits)
    )
    slots = array(*(_hash_slot(_key(col("gram"), n)) for n in range(width - 1)))
    entries = (
        _with_table_layout(indexed_lines, min_similarity)
        .withColumn("codes", concat("codes", lit(bytes(width))))
        .withColumn("at", explode(sequence(-n_pages, n_offsets - 1)))
        .withColumn("gram", when(offset >= 0, _pack_codes(offset, width)))
        .withColumn(
            "bit", expr(f"IF(at < 0, 0L, shiftleft(1L, INT(id % {LINES_PER_PANEL})))")
        )
        .withColumn("zone", explode_outer(when(offset >= 0, zones)))
        .withColumn(
            "slot",
            explode(when(offset >= 0, slots).otherwise(array(offset * page_slots))),
        )
    )
    page = shiftright(col("slot").bitwiseAND(col("slots") - 1), _PAGE_BITS)
    masks = (
        bit_or(
            when(col("slot").bitwiseAND(page_slots - 1) == n, col("bit")).otherwise(0)
        )
        for n in range(page_slots)
    )
    sorted_pages = sort_array(collect_list(struct("page", "masks")))
    return (
        entries.groupBy(
            "tile", expr(f"id DIV {LINES_PER_PANEL}").alias("panel"), page.alias("page")
        )
        .agg(array(*masks).alias("masks"))
        .groupBy("tile", "panel")
        .agg(flatten(sorted_pages["masks"]).alias("table"))
    )


def _segment_width(min_similarity: float) -> int:
    widths = range(2, _MAX_SEGMENT_WIDTH + 1)
    return max(
        (n for n in widths if n * (1 - min_similarity) <= _EDITS_PER_SEGMENT), default=2
    )


def _with_table_layout(lines: DataFrame, min_similarity: float) -> DataFrame:
    """Add the number of hash table ``slots`` and the ``zone_width`` in half-character units."""
    bits = ceil(log2(col("scale") * _SLOTS_PER_CHARACTER))
    slots = F.pow(2, least(greatest(bits, lit(_MIN_SLOT_BITS)), lit(_MAX_SLOT_BITS)))
    zone_width = 2 * greatest(
        col("scale") * (1 / min_similarity - 1), lit(_MIN_ZONE_WIDTH)
    )
    return compute_once(lines, slots=slots.cast("int"), zone_width=zone_width)


def _pack_codes(start: Column, width: int) -> Column:
    """Pack ``width`` bytes of ``codes``, from zero-based offset ``start``, into a bigint."""
    return conv(F.hex(substr("codes", start + 1, lit(width))), 16, 10).cast("bigint")


def _key(packed: Column, offset_from_end: int) -> Column:
    """Delete the character at zero-based ``offset_from_end`` from ``packed``."""
    suffix_mask = (1 << 8 * offset_from_end) - 1
    return (
        shiftright(packed, 8)
        .bitwiseAND(~suffix_mask)
        .bitwiseOR(packed.bitwiseAND(suffix_mask))
    )


def _zone_index(half_char_offset: Column) -> Column:
    return floor((half_char_offset - col("size")) / col("zone_width") + 0.5)


def _hash_slot(key: Column) -> Column:
    zoned_key = key.bitwiseXOR(shiftleft("zone", 8 * _MAX_SEGMENT_WIDTH))
    return F.hash(zoned_key).bitwiseAND(col("slots") - 1)
