"""Remove exact and near-duplicate lines across a corpus, using only built-in Spark functions.

Two lines share an edge if their edit similarity meets a threshold, and only the first line of each
connected component is kept. A cheap approximate stage clusters the closest duplicates, then an
exact stage completes the components.

Stage one computes a word-level SimHash (Charikar, 2002) for each distinct normalized line and
splits it into 32-bit blocks. By the pigeonhole principle, hashes whose Hamming distance is less
than the number of blocks agree on a whole block (Manku et al., 2007), so they share a *bucket*.

To avoid all-pairs comparison, each bucket is processed by iterative leader clustering. Each pass
samples a few *leaders* and compares the remaining lines with them. Matching lines become
*followers* and are removed from the bucket along with their leader, so each cluster of near
duplicates takes linear time. A line is compared with the followers of a non-matching leader only if
it ends up in a different component and the triangle inequality allows a match.

Most matching pairs share no bucket, so stage two does not use buckets. Lines close to their
component's root form a metric *ball* centred on it, and every other line is a singleton ball. A
ball is represented by its *probes*: all of its lines, or only its centre if it is large. Probes of
compatible lengths are compared in size-bounded tiles, 60 pairs at a time (see ``edit_bounds``), and
pairs are pruned only by lower bounds on edit distance. This finds every edge that would merge two
components, but takes time quadratic in the number of probes. Storage is not quadratic: tiles are
joined in passes, each of which reads the lines it needs from the documents and releases its files
before the next pass.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from operator import or_

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    expr,
    floor,
    get,
    greatest,
    inline,
    least,
    levenshtein,
    lit,
    log,
    pmod,
    posexplode,
    regexp_replace,
    row_number,
    sequence,
    shiftright,
    sort_array,
    split,
    struct,
    substr,
    transform,
    trim,
    when,
    xxhash64,
)

from crestline.functions.text import lower_case
from crestline.llm.corpus import (
    prepare_join_side,
    repartition_if_small,
    checkpoint_rows,
    stored_briefly,
    select_texts,
)
from crestline.llm.edit_bounds import (
    LINES_PER_PANEL,
    TABLE_SETTINGS,
    find_candidate_pairs,
    with_segments,
)
from crestline.operators.components import component_roots
from crestline.operators.projection import compute_once
from crestline.operators.skew import NUM_SALTS
from crestline.session import default_settings

# Four 16-bit counters are packed into one long, so each word costs one addition per four hash bits.
# Lines with more distinct words than a counter can hold get one SimHash per chunk of this size.
_WORDS_PER_HASH = (1 << 14) - 1
_COUNTER_ONES = 0x0001_0001_0001_0001

_PIECE_CHARACTERS = (256, 2048)

# Leaders per bucket. Spark applies window group limits of up to 1,000 rows before the shuffle.
_FIRST_LEADERS = 2
_LEADER_GROWTH = 8
_MOST_LEADERS = 512

_BAND_RATIO = 1.06
_SEGMENT_CHARACTERS = 4

# One edit distance from a ball's centre costs about as much as lower bounds for this many lines.
_MOST_PROBES = 4096

# Weight budget for each side of a tile. An index-side (resident) probe has weight 2 and a
# query-side (visitor) probe 1/4. Long probes use their length divided by the side's constant below.
_BALLS_PER_TILE = 4096
_RESIDENT_CHARACTERS = 128
_VISITOR_CHARACTERS = 4096
_PANELS_PER_ROW = 1 << 20

# Each tile pass shuffles this fraction of the query-side data, or enough to keep all cores busy.
_SHARE_PER_PASS = 1 / 8
_SEAT_BYTES = 32


def remove_repeated_lines(
    docs: DataFrame, *, min_similarity: float = 0.8, blocks: int = 4
) -> DataFrame:
    """Deduplicate similar lines, keeping the first of each cluster by ``doc_id`` and position.

    Text is split on line feeds and compared after ``normalize_line``. Two lines match if their edit
    distance is at most ``1 - min_similarity`` times the longer line's length. The number of SimHash
    ``blocks`` affects performance only. Returns one row per input row with ``doc_id``, the
    remaining ``text``, ``n_lines`` and ``n_removed``. Lines without letters or digits are always
    kept, so null or empty text yields one empty line. Duplicate rows get the same result.

    Texts are never truncated. Extra columns and rows with a null ID are ignored. Empty input
    produces an empty result.
    """
    if not 0 < min_similarity <= 1 or blocks < 1:
        raise ValueError(
            "min_similarity must be above 0 and at most 1, and blocks at least 1."
        )
    lines = repartition_if_small(select_texts(docs)).select(
        "doc_id", split("text", "\n").alias("lines")
    )
    hashed = checkpoint_rows(
        compute_simhashes(_get_first_occurrences(lines), blocks).drop(
            "digest0", "digest1"
        )
    )
    near_duplicates = _find_near_duplicate_lines(hashed, lines, min_similarity)

    deduped = hashed.join(
        prepare_join_side(near_duplicates), ["doc_id", "line_no"], "left_anti"
    )
    retained = checkpoint_rows(
        deduped.groupBy("doc_id").agg(collect_set("line_no").alias("kept"))
    )
    blank_indices = transform("lines", lambda line, i: when(_is_blank(line), i))
    indices = sort_array(
        concat(coalesce("kept", array()), array_compact(blank_indices))
    )
    return (
        lines.join(prepare_join_side(retained), "doc_id", "left")
        .withColumn("kept", transform(indices, lambda i: get("lines", i)))
        .select(
            "doc_id",
            array_join("kept", "\n").alias("text"),
            F.size("lines").cast("bigint").alias("n_lines"),
            (F.size("lines") - F.size("kept")).cast("bigint").alias("n_removed"),
        )
    )


def normalize_line(line: Column) -> Column:
    """Lowercase, replace each run of anything but letters, marks and digits with a space, and trim."""
    return trim(regexp_replace(lower_case(line), r"[^\p{L}\p{M}\p{N}]+", " "))


def compute_simhashes(lines: DataFrame, blocks: int) -> DataFrame:
    """Replace the normalized ``line`` column with its SimHash ``buckets``.

    A SimHash bit is 1 if it is set in the hashes of more than half of the line's distinct words. A
    bucket key is the block index followed by its bits. The other columns must form a unique key.
    """
    keys = [name for name in lines.columns if name != "line"]
    hashes = {f"hash{n}": xxhash64("word", lit(n)) for n in range((blocks + 1) // 2)}
    counters = [
        F.sum(shiftright(name, shift).bitwiseAND(_COUNTER_ONES))
        for name in hashes
        for shift in range(16)
    ]
    # Adding this bias sets bit 14 of a counter exactly when it exceeds half the word count.
    bias = (_WORDS_PER_HASH - shiftright(count("*"), 1)) * _COUNTER_ONES

    def build_bucket_key(block: int) -> Column:
        majority_bits = [
            shiftright((counter + bias).bitwiseAND(_COUNTER_ONES << 14), 14 - offset)
            for offset, counter in enumerate(counters[8 * block : 8 * block + 8])
        ]
        return reduce(Column.bitwiseOR, majority_bits, lit(block << 56))

    words = array_distinct(split("line", " "))
    return (
        lines.select(*keys, posexplode(words).alias("at", "word"))
        .withColumns(hashes)
        .groupBy(*keys, expr(f"at DIV {_WORDS_PER_HASH}"))
        .agg(array(*map(build_bucket_key, range(blocks))).alias("buckets"))
        .select(*keys, "buckets")
    )


def _is_blank(line: Column) -> Column:
    return ~line.rlike(r"[\p{L}\p{M}\p{N}]")


def _get_first_occurrences(lines: DataFrame) -> DataFrame:
    """Return the first occurrence of each normalized line, partitioned by a 128-bit digest.

    The digest columns are kept so that the later word aggregation avoids a second shuffle.
    """
    return (
        lines.select("doc_id", posexplode("lines").alias("line_no", "line"))
        .filter(~_is_blank(col("line")))
        .withColumn("line", normalize_line(col("line")))
        .groupBy(
            *(xxhash64(lit(seed), "line").alias(f"digest{seed}") for seed in (0, 1))
        )
        .agg(F.min(struct("doc_id", "line_no", "line")).alias("first"))
        .select("digest0", "digest1", "first.*", F.length("first.line").alias("size"))
    )


def _find_near_duplicate_lines(
    hashed: DataFrame, lines: DataFrame, min_similarity: float
) -> DataFrame:
    """Return ``(doc_id, line_no)`` for each distinct line that is not first in its component."""
    entries = hashed.select(
        _line_key().alias("node"), explode("buckets").alias("bucket")
    )
    shared_buckets = checkpoint_rows(
        entries.groupBy("bucket").count().filter(col("count") > 1).select("bucket")
    )
    members = checkpoint_rows(
        entries.join(prepare_join_side(shared_buckets), "bucket", "left_semi")
    )

    with stored_briefly(_lookup_line_texts(members.select("node.*"), lines)) as texts:
        pass_results = zip(
            *_iter_leader_passes(members, texts, min_similarity), strict=True
        )
        edges, assignments = (reduce(DataFrame.union, parts) for parts in pass_results)
        roots = component_roots(edges)
        merged_roots = component_roots(
            checkpoint_rows(
                _find_follower_edges(assignments, roots, texts, min_similarity)
            )
        )
        remapped = _with_roots(roots.toDF("node", "other"), merged_roots).select(
            "node", "other_root"
        )
        roots = checkpoint_rows(merged_roots.union(remapped))
        radius = _max_edit_distance(min_similarity) / 2
        ball_membership = checkpoint_rows(
            _within(roots.toDF("node", "other"), texts, radius)
        )

    lengths = hashed.select(_line_key().alias("node"), "size").distinct()
    final_roots = component_roots(
        _find_remaining_edges(roots, ball_membership, lengths, lines, min_similarity)
    )
    return roots.union(final_roots).select("node.*")


def _line_key() -> Column:
    return struct("doc_id", "line_no")


def _lookup_line_texts(line_keys: DataFrame, lines: DataFrame) -> DataFrame:
    keys_by_doc = checkpoint_rows(
        line_keys.groupBy("doc_id").agg(collect_set("line_no").alias("numbers"))
    )
    selected_lines = transform(
        "numbers", lambda n: struct(n.alias("line_no"), get("lines", n).alias("line"))
    )
    return (
        lines.join(prepare_join_side(keys_by_doc), "doc_id")
        .select("doc_id", inline(selected_lines))
        .select(_line_key().alias("node"), normalize_line(col("line")).alias("line"))
        .distinct()
    )


def _iter_leader_passes(
    members: DataFrame, texts: DataFrame, min_similarity: float
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield ``(edges, assignments)`` for each leader clustering pass.

    Assignments hold each non-leader line's matching ``leader``, if any, and its non-matching
    leaders in ``missed``.
    """
    rank = row_number().over(
        Window.partitionBy("bucket").orderBy(xxhash64("node"), "node")
    )
    leader = F.min(when(col("linked"), col("other"))).alias("leader")
    unmatched = collect_list(when(col("linked").isNull(), col("other"))).alias("missed")
    num_leaders = _FIRST_LEADERS
    while True:
        sampled = members.withColumn("rank", rank).filter(col("rank") <= num_leaders)
        leaders = checkpoint_rows(
            sampled.groupBy("bucket").agg(collect_list("node").alias("leaders"))
        )
        candidates = members.join(prepare_join_side(leaders), "bucket").withColumn(
            "other", explode("leaders")
        )
        edges = checkpoint_rows(
            _within(candidates, texts, _max_edit_distance(min_similarity))
        )
        assignments = checkpoint_rows(
            candidates.filter(~array_contains("leaders", col("node")))
            .join(
                _symmetrize_edges(edges).withColumn("linked", lit(True)),
                ["node", "other"],
                "left",
            )
            .groupBy("bucket", "node")
            .agg(leader, unmatched)
        )
        yield edges, assignments
        members = assignments.filter(col("leader").isNull()).select("bucket", "node")
        if members.isEmpty():
            return
        num_leaders = min(num_leaders * _LEADER_GROWTH, _MOST_LEADERS)


def _find_follower_edges(
    assignments: DataFrame, roots: DataFrame, texts: DataFrame, min_similarity: float
) -> DataFrame:
    """Return pairs of ``roots`` whose components are connected by an edge to a follower."""
    join_keys = ["bucket", "other"]
    followers = assignments.filter(col("leader").isNotNull()).select(
        "bucket",
        col("leader").alias("other"),
        pmod(xxhash64("node"), lit(NUM_SALTS)).alias("salt"),
        col("node").alias("follower"),
    )
    unmatched = assignments.select("bucket", "node", explode("missed").alias("other"))
    candidates = unmatched.join(
        followers.select(*join_keys).distinct(), join_keys, "left_semi"
    )
    cross_component = checkpoint_rows(
        _with_roots(candidates, roots).filter(col("node_root") != col("other_root"))
    )
    if cross_component.isEmpty():
        return cross_component.select("node", "other")
    two_hop_pairs = checkpoint_rows(
        _within(cross_component, texts, _max_two_hop_edit_distance(min_similarity))
    )
    pairs = (
        cross_component.join(
            _symmetrize_edges(two_hop_pairs), ["node", "other"], "left_semi"
        )
        .join(followers.drop("follower").distinct(), join_keys)
        .join(followers, [*join_keys, "salt"])
        .select("node", col("follower").alias("other"))
    )
    edges = _within(pairs, texts, _max_edit_distance(min_similarity))
    return (
        _with_roots(edges, roots)
        .select("node_root", "other_root")
        .toDF("node", "other")
    )


def _find_remaining_edges(
    roots: DataFrame,
    ball_membership: DataFrame,
    lengths: DataFrame,
    lines: DataFrame,
    min_similarity: float,
) -> DataFrame:
    """Return pairs of ``roots`` whose components are connected by any edge.

    ``ball_membership`` maps lines to their ball centres, and ``lengths`` holds every line's length.
    """
    members = checkpoint_rows(
        lengths.join(ball_membership, "node", "left").select(
            "node", coalesce("other", "node").alias("centre"), "size"
        )
    )
    radius = when(
        count("*") > 1, ceil(F.max("size") * (1 - min_similarity) / 2)
    ).otherwise(0)
    balls = members.groupBy(col("centre").alias("node")).agg(
        F.min("size").alias("shortest"),
        F.max("size").alias("longest"),
        radius.alias("radius"),
        count("*").alias("count"),
    )
    balls = balls.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    ball_pairs = checkpoint_rows(
        _near_balls(checkpoint_rows(balls), members, lines, min_similarity)
    )
    candidate_members = members.join(
        _symmetrize_edges(ball_pairs).toDF("centre", "other"), "centre", "left_semi"
    )

    salted = members.select(
        col("centre").alias("other"),
        pmod(xxhash64("node"), lit(NUM_SALTS)).alias("salt"),
        col("node").alias("partner"),
    )
    pairs = (
        ball_pairs.toDF("centre", "other")
        .join(members, "centre")
        .join(salted.drop("partner").distinct(), "other")
        .join(salted, ["other", "salt"])
        .select("node", col("partner").alias("other"))
    )
    with stored_briefly(
        _lookup_line_texts(candidate_members.select("node.*"), lines)
    ) as texts:
        edges = checkpoint_rows(
            _within(pairs, texts, _max_edit_distance(min_similarity))
        )
    return (
        _with_roots(edges, roots)
        .select("node_root", "other_root")
        .toDF("node", "other")
    )


def _near_balls(
    balls: DataFrame, members: DataFrame, lines: DataFrame, min_similarity: float
) -> DataFrame:
    """Return pairs of centres in different components whose balls may contain matching lines."""
    spark = balls.sparkSession
    cores = spark.sparkContext.defaultParallelism
    with stored_briefly(_build_probes(balls, members, min_similarity)) as raw_probes:
        grid = _Grid.of(raw_probes)
        probes = checkpoint_rows(grid.numbered(raw_probes))
    edits = when(col("radius") == 0, floor(col("size") * (1 - min_similarity) + 1e-9))

    def segment_probes(pass_probes: DataFrame) -> DataFrame:
        texts = _lookup_line_texts(pass_probes.select("node.*"), lines).withColumn(
            "size", F.length("line")
        )
        return with_segments(texts.join(pass_probes, "node"), edits, min_similarity)

    def run_join_pass(tiles: range) -> DataFrame:
        probe_ids = DataFrame.union(*grid.seats(probes, tiles)).select("id").distinct()
        with (
            stored_briefly(probes.join(probe_ids, "id", "left_semi")) as pass_probes,
            stored_briefly(segment_probes(pass_probes)) as segmented,
            default_settings(spark, TABLE_SETTINGS),
        ):
            # Tiles are small but compute-heavy, so give each its own task regardless of size.
            num_partitions = max(len(tiles), cores)
            sides = (
                side.repartitionById(num_partitions, "tile")
                for side in grid.seats(segmented, tiles)
            )
            pairs = find_candidate_pairs(*sides, min_similarity)
            return checkpoint_rows(
                _verify_candidate_pairs(
                    pairs, segmented, num_partitions, min_similarity
                )
            )

    return reduce(DataFrame.union, map(run_join_pass, grid.passes(cores))).distinct()


def _build_probes(
    balls: DataFrame, members: DataFrame, min_similarity: float
) -> DataFrame:
    """Build each ball's probes with their length band (``home``) and bands to search (``visited``).

    A line searches from its own band down to that of its shortest possible match. The centre of a
    large ball also searches the bands of longer matches, because their bound ignores its radius.
    """

    def get_band(length: Column) -> Column:
        return floor(log(_BAND_RATIO, greatest(length, lit(1)))).cast("int")

    is_large = col("count") > _MOST_PROBES
    balls = balls.withColumn("centre", col("node"))
    centre_probes = balls.filter(is_large).select(
        "node", "centre", "root", "shortest", "longest", "radius"
    )
    member_probes = members.join(
        balls.filter(~is_large).select("centre", "root"), "centre"
    )
    probes = centre_probes.union(
        member_probes.select("node", "centre", "root", "size", "size", lit(0))
    )

    longest = col("longest")
    max_length = when(col("radius") > 0, longest / min_similarity + 1).otherwise(
        longest
    )
    query_bands = sequence(
        get_band(floor(col("shortest") * min_similarity)), get_band(max_length)
    )
    return probes.withColumns({"home": get_band(longest), "visited": query_bands}).drop(
        "shortest"
    )


@dataclass(frozen=True)
class _Grid:
    """Tile layout per length band: ``rows`` partition the index side, ``columns`` the query side.

    Tile IDs are consecutive across bands. ``moved`` holds the bytes shuffled to each band's tiles.
    """

    rows: np.ndarray
    columns: np.ndarray
    moved: np.ndarray

    @classmethod
    def of(cls, probes: DataFrame) -> "_Grid":
        """Build a grid of size-bounded tiles for ``probes``."""
        longest = col("longest")
        is_indexed = col("band") == col("home")
        index_weight = when(
            is_indexed, greatest(longest / _RESIDENT_CHARACTERS, lit(2))
        )
        query_weight = greatest(longest / _VISITOR_CHARACTERS, lit(1 / 4))
        rows, columns = (
            ceil(F.sum(weight) / _BALLS_PER_TILE)
            for weight in (index_weight.otherwise(0), query_weight)
        )
        band_stats = (
            probes.withColumn("band", explode("visited"))
            .groupBy("band")
            .agg(rows, columns, rows * F.sum(longest + _SEAT_BYTES))
            .collect()
        )
        table = np.zeros(
            (max((band for band, *_ in band_stats), default=0) + 1, 3), np.int64
        )
        for band, *stats in band_stats:
            table[band] = stats
        return cls(*table.T)

    @property
    def starts(self) -> np.ndarray:
        """The first tile ID of each band, followed by the total tile count."""
        return np.cumsum([0, *self.rows * self.columns])

    def numbered(self, probes: DataFrame) -> DataFrame:
        """Assign each probe a ``row`` and a sequential ``id`` starting at the row's first panel."""
        offset = (
            row_number().over(Window.partitionBy("home", "row").orderBy("node")) - 1
        )
        global_row = _literal_array_item(np.cumsum([0, *self.rows]), "home") + col(
            "row"
        )
        return probes.withColumn(
            "row", pmod(xxhash64("node"), _literal_array_item(self.rows, "home"))
        ).withColumn("id", global_row * LINES_PER_PANEL * _PANELS_PER_ROW + offset)

    def passes(self, cores: int) -> list[range]:
        """Split tiles into ranges of similar shuffle size; adjacent tiles share most lines."""
        cumulative_bytes = np.cumsum([0, *self.moved])
        query_bytes = (self.moved / np.maximum(self.rows, 1)).sum()
        bytes_per_pass = max(
            query_bytes * _SHARE_PER_PASS,
            2 * _BALLS_PER_TILE * _VISITOR_CHARACTERS * cores,
        )
        num_passes = math.ceil(cumulative_bytes[-1] / bytes_per_pass)
        splits = np.interp(
            np.linspace(0, cumulative_bytes[-1], num_passes + 1),
            cumulative_bytes,
            self.starts,
        )
        boundaries = sorted({0, *map(int, splits), max(int(self.starts[-1]), 1)})
        return [range(*pair) for pair in pairwise(boundaries)]

    def seats(self, probes: DataFrame, tiles: range) -> tuple[DataFrame, DataFrame]:
        """Return the query and index sides of ``tiles``; ``tile`` is relative to the first tile."""
        rows = _literal_array_item(self.rows, "band")
        columns = _literal_array_item(self.columns, "band")
        first_band, last_band = (
            np.searchsorted(self.starts[:-1], [tiles[0], tiles[-1]], side="right") - 1
        )

        def assign_tiles(
            band: Column, num_replicas: Column, row: Column, column: Column
        ) -> DataFrame:
            tile = (
                _literal_array_item(self.starts, "band")
                + row * columns
                + column
                - tiles.start
            )
            in_pass = col("band").between(int(first_band), int(last_band)) & (rows > 0)
            return (
                probes.withColumn("band", band)
                .withColumn(
                    "met", explode(when(in_pass, sequence(lit(0), num_replicas - 1)))
                )
                .filter(tile.between(0, len(tiles) - 1))
                .withColumn("tile", tile.cast("int"))
                .withColumn("scale", ceil(F.pow(_BAND_RATIO, col("band") + 1)))
            )

        replica_index = col("met")
        query_column = pmod(xxhash64("id"), columns)
        return (
            assign_tiles(explode("visited"), rows, replica_index, query_column),
            assign_tiles(col("home"), columns, col("row"), replica_index),
        )


def _literal_array_item(values: np.ndarray, index_col: str) -> Column:
    return get(lit(values), index_col)


def _verify_candidate_pairs(
    pairs: DataFrame, probes: DataFrame, num_partitions: int, min_similarity: float
) -> DataFrame:
    """Return the centres of candidate ``pairs`` whose ``probes`` are close enough for an edge."""
    index_side = probes.select(
        expr(f"id DIV {LINES_PER_PANEL}").alias("panel"),
        *(col(name).alias(f"other_{name}") for name in probes.columns),
    )
    edge_threshold = floor(
        greatest("longest", "other_longest") * (1 - min_similarity) + 1e-9
    )
    max_distance = (edge_threshold + col("radius") + col("other_radius")).cast("int")
    is_candidate = expr(
        f"getbit(open, INT(other_id % {LINES_PER_PANEL})) = 1 AND root != other_root"
        " AND (radius > 0 OR size > other_size OR size = other_size AND id > other_id)"
    )
    candidates = (
        pairs.join(probes, "id")
        .repartition(num_partitions, "panel")
        .join(index_side.repartition(num_partitions, "panel").hint("merge"), "panel")
        .filter(is_candidate & (F.abs(col("size") - col("other_size")) <= max_distance))
    )
    passes_segment_filter = _count_unmatched_segments(col("reach")) <= col("reach")
    return (
        compute_once(candidates, reach=max_distance)
        .filter(
            passes_segment_filter & expr("levenshtein(line, other_line, reach) >= 0")
        )
        .select(col("centre").alias("node"), col("other_centre").alias("other"))
        .distinct()
    )


def _count_unmatched_segments(edits: Column) -> Column:
    """Count segments of ``codes`` not found in ``other_codes`` at any offset ``edits`` allows.

    Segments do not overlap, so each unmatched segment requires at least one separate edit.
    """
    size = col("size")
    max_left_shift = shiftright(edits + size - col("other_size"), 1)

    def is_unmatched(start: Column) -> Column:
        window_start = greatest(start - max_left_shift, lit(1))
        window = substr("other_codes", window_start, edits + _SEGMENT_CHARACTERS).cast(
            "string"
        )
        return ~window.contains(
            substr("codes", start, lit(_SEGMENT_CHARACTERS)).cast("string")
        )

    return F.size(
        F.filter(sequence(lit(1), size, lit(_SEGMENT_CHARACTERS)), is_unmatched)
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("other", "node"))


def _with_roots(pairs: DataFrame, roots: DataFrame) -> DataFrame:
    for endpoint in ("node", "other"):
        pairs = pairs.join(roots.toDF(endpoint, f"{endpoint}_root"), endpoint, "left")
        pairs = pairs.withColumn(
            f"{endpoint}_root", coalesce(f"{endpoint}_root", endpoint)
        )
    return pairs


def _max_edit_distance(min_similarity: float) -> Column:
    return greatest("size", "other_size") * (1 - min_similarity)


def _max_two_hop_edit_distance(min_similarity: float) -> Column:
    """Return the maximum edit distance between two lines with a common neighbour.

    The neighbour is at most ``1 / min_similarity`` times as long as either line.
    """
    return (col("size") + col("other_size")) * (1 / min_similarity - 1)


def _within(pairs: DataFrame, texts: DataFrame, edits: Column) -> DataFrame:
    """Return distinct unordered ``pairs`` within edit distance ``edits``, excluding self-pairs."""
    canonical_pairs = pairs.filter(col("node") != col("other")).select(
        greatest("node", "other").alias("node"), least("node", "other").alias("other")
    )
    text_pairs = compute_once(
        canonical_pairs.distinct()
        .join(texts, "node")
        .join(texts.toDF("other", "other_line"), "other"),
        size=F.length("line").cast("bigint"),
        other_size=F.length("other_line").cast("bigint"),
    )
    max_length = greatest("size", "other_size")
    max_edits = col("allowed")
    fast_paths = (
        (max_length > size) & (_edit_distance_upper_bound(size) <= max_edits)
        for size in _PIECE_CHARACTERS
    )
    is_match = reduce(
        or_, [*fast_paths, expr("levenshtein(line, other_line, allowed) >= 0")]
    )
    return (
        text_pairs.withColumn(
            "allowed", floor(least(max_length, edits) + 1e-9).cast("int")
        )
        .filter((F.abs(col("size") - col("other_size")) <= max_edits) & is_match)
        .select("node", "other")
    )


def _edit_distance_upper_bound(chunk_size: int) -> Column:
    """Compute an upper bound on edit distance by splitting both lines into equally many chunks.

    The bound takes linear rather than quadratic time and is tight for near duplicates.
    """
    num_chunks = ceil(greatest("size", "other_size") / chunk_size)

    def get_chunk(line_col: str, size_col: str, chunk_no: Column) -> Column:
        start, end = (
            floor(col(size_col) * i / num_chunks) for i in (chunk_no - 1, chunk_no)
        )
        return substr(line_col, (start + 1).cast("int"), (end - start).cast("int"))

    def add_chunk_distance(edits: Column, chunk_no: Column) -> Column:
        left = get_chunk("line", "size", chunk_no)
        right = get_chunk("other_line", "other_size", chunk_no)
        return edits + levenshtein(left, right)

    return aggregate(sequence(lit(1), num_chunks), lit(0), add_chunk_distance)
