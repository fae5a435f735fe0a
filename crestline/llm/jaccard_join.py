"""Near-duplicate detection as an exact self-join in the metric space of shingle sets.

Pivots partition the documents into Voronoi regions, documents near a boundary are replicated into
the neighbouring regions, and the regions are joined recursively (see ``voronoi``). The ``guest``
column distinguishes these replicas from a region's primary members. Regions too large for a task
are split by Spark jobs; the others finish their recursion inside one task.

Jaccard distance is at most 1, and almost all pairs of documents are exactly that far apart, so
pivots alone cannot separate unrelated documents: all would fall in every replication window. The
recursion therefore starts from *candidate components*, sets of documents that provably have no
match outside the set. Two lossless filters find them; neither confirms a match.

Redundant work is deduplicated. Among documents with identical text, only the first is ranked and
joined. Among shingles that occur in the same documents, only one is joined back to them.

Shingles take several times the space of their texts, and splitting a region replicates them. Every
step therefore runs in passes, over hash ranges or subsets of the regions, and frees the files of
one pass before the next.
"""

import math
from contextlib import ExitStack
from fractions import Fraction
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    bit_xor,
    bool_and,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    first,
    greatest,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from crestline.llm import voronoi
from crestline.llm.batches import (
    WHITESPACE,
    Words,
    lengths_to_offsets,
    dictionary_encode,
    extend_hashes,
    build_list_array,
    map_groups,
    map_text_batches,
    concat_ranges,
)
from crestline.llm.corpus import (
    prepare_join_side,
    repartition_if_small,
    checkpoint_rows,
    stored_briefly,
    select_texts,
    exclude_documents,
)
from crestline.operators.components import component_roots
from crestline.operators.skew import broadcast_if_small, with_group_total

SHINGLES_PER_TASK = 1_000_000

# A distributed split uses few pivots, because every cell may replicate the whole region. Cells are
# halved so that regions shrink even if all primary members have the same nearest pivot.
_PIVOTS_ACROSS_TASKS = 4
_PARTS_ACROSS_TASKS = 2
_LEAST_SHINGLES_PER_CUT = 16_000_000

_LINKS_PER_TASK = 100_000

# Hash ranges that are scanned, in order, for shingles unique to one document.
_LONER_PARTS = ((0.0, 0.3), (0.3, 0.6), (0.6, 0.9))

# Fraction of the corpus covered by each shingle-ranking pass, and the minimum text size per pass.
_SHARE_PER_PASS = 1 / 8
_LEAST_BYTES_PER_PASS = 32 * 1024 * 1024

# Candidate components are shuffled as arrays, which are this many times denser than exploded rows.
_ARRAY_DENSITY = 4

_SETS = "n_shingles bigint, shingles array<bigint>"
_LINKS = "node bigint, other bigint"
_MEMBERS = "region string, connected boolean, doc_id bigint, guest boolean, shingles array<bigint>"


def find_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    shingles_per_task: int = SHINGLES_PER_TASK,
    count_links: bool = False,
) -> DataFrame:
    """Group the documents that are connected by a Jaccard similarity of at least ``threshold``.

    Words are split on ASCII whitespace, with A to Z lowercased. A document's shingle set holds its
    distinct n-grams of ``shingle_words`` words, as 64-bit hashes; a shorter text is one shingle.
    Returns one row per ``doc_id``, even if its input row is duplicated, with ``n_shingles`` and
    ``component_id``, the smallest id in its connected component. A text that is null or has no
    words has an empty set and forms its own component. The ``threshold`` is inclusive. No match is
    lost to sampling or caps; ``shingles_per_task`` only bounds a task's memory.

    ``count_links`` adds ``n_links``, the exact number of other documents that each one matches.
    This compares all pairs of distinct sets in a candidate component, which grouping alone avoids.

    Texts are never truncated. Other columns and rows with a null id are ignored, and empty input
    returns no rows.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, and shingle_words at least 1."
        )
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
    texts = repartition_if_small(select_texts(docs, "binary"))

    # Edges are counted within candidate components, so counting must keep exact duplicates in them.
    documents = _summarize_documents(texts, find_copies=not count_links)
    isolated, remaining_texts, passes = _split_isolated_documents(
        texts, documents, shingle_words, exact_threshold
    )
    set_sizes, candidate_edges = _prefix_ties(
        remaining_texts, shingle_words, exact_threshold, passes
    )
    candidates = _find_candidate_components(candidate_edges)

    edges = []
    edge_counts = []
    num_buckets = math.ceil(passes / _ARRAY_DENSITY)
    for bucket in range(num_buckets):
        bucket_candidates = candidates.filter(
            pmod(xxhash64("root"), lit(num_buckets)) == bucket
        )
        with stored_briefly(
            _first_regions(texts, bucket_candidates, shingle_words)
        ) as members:
            edges.append(_join_regions(members, exact_threshold, shingles_per_task))
            if count_links:
                edge_counts.append(
                    _count_edges(members, exact_threshold, shingles_per_task)
                )

    roots = component_roots(reduce(DataFrame.union, edges)).toDF("doc_id", "root")
    components = (
        isolated.unionByName(set_sizes.distinct())
        .join(roots, "doc_id", "left")
        .select(
            "doc_id", "n_shingles", coalesce("root", "doc_id").alias("component_id")
        )
    )
    if not count_links:
        return _add_exact_duplicates(checkpoint_rows(components), documents)
    return components.join(
        reduce(DataFrame.union, edge_counts), "doc_id", "left"
    ).fillna({"n_links": 0})


def drop_near_duplicates(docs: DataFrame, **options: object) -> DataFrame:
    """Keep the smallest id in each component. ``options`` go to ``find_near_duplicates``."""
    components = find_near_duplicates(docs, **options)
    return exclude_documents(
        docs, components.filter(col("doc_id") != col("component_id"))
    )


def _summarize_documents(texts: DataFrame, find_copies: bool) -> DataFrame:
    """Return each id's ``rows``, ``bytes`` and ``original``, the smallest id of a duplicated text.

    Texts are compared by 128-bit digests. An id with several rows may have several texts, so it is
    excluded from exact deduplication.
    """
    digest_halves = {f"half{n}": xxhash64(lit(n), "text") for n in (0, 1)}
    documents = checkpoint_rows(
        texts.groupBy("doc_id").agg(
            F.count("*").alias("rows"),
            F.sum(length("text")).alias("bytes"),
            *(F.min(half).alias(name) for name, half in digest_halves.items()),
        )
    )
    if not find_copies:
        return documents.drop(*digest_halves).withColumn(
            "original", lit(None).cast("bigint")
        )

    dedup_keys = [*digest_halves, "rows"]
    # Checkpointing gives a plain shuffle join, so AQE can split partitions skewed by a common text.
    originals = checkpoint_rows(
        documents.filter(col("rows") == 1)
        .groupBy(*dedup_keys)
        .agg(F.min("doc_id").alias("original"), F.count("*").alias("ids"))
        .filter(col("ids") > 1)
    )
    return checkpoint_rows(
        documents.join(originals, dedup_keys, "left").drop(*digest_halves, "ids")
    )


def _add_exact_duplicates(components: DataFrame, documents: DataFrame) -> DataFrame:
    """Add exact duplicates to their originals' components. Texts without words stay singletons."""
    component_id = when(col("n_shingles") > 0, col("component_id")).otherwise(
        col("doc_id")
    )
    duplicates = (
        documents.filter(col("doc_id") != col("original"))
        .join(components.withColumnRenamed("doc_id", "original"), "original")
        .select("doc_id", "n_shingles", component_id.alias("component_id"))
    )
    return components.unionByName(duplicates)


def _build_shingle_sets(
    texts: DataFrame, width: int, part: tuple[float, float] = (0, 1)
) -> DataFrame:
    """Replace ``text`` with its total shingle count and its shingles in the hash range ``part``."""
    passthrough_schema = "".join(
        f"{name} {dtype}, " for name, dtype in texts.dtypes if name != "text"
    )
    return map_text_batches(
        texts,
        partial(_shingle_batch, width=width, part=part),
        passthrough_schema + _SETS,
    )


def _shingle_batch(rows: pa.RecordBatch, width: int, part: tuple[float, float]) -> dict:
    words = Words.split(rows["text"], WHITESPACE)
    vocabulary, indices = dictionary_encode(words.values)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64
    ).take(indices)

    word_counts = np.diff(words.bounds)
    shingle_counts = np.maximum(word_counts - width + 1, np.sign(word_counts))
    hashes = _hash_shingles(word_hashes, words.bounds, shingle_counts, width)

    offsets = lengths_to_offsets(shingle_counts)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first = np.ones(len(hashes), dtype=bool)
    is_first[1:] = hashes[1:] != hashes[:-1]
    is_first[offsets[:-1][shingle_counts > 0]] = True
    low, high = (np.uint64(bound * 2**32) for bound in part)
    upper_bits = hashes >> np.uint64(32)
    selected = np.flatnonzero(is_first & (low <= upper_bits) & (upper_bits < high))
    return {
        **{name: rows[name] for name in rows.schema.names if name != "text"},
        "n_shingles": np.diff(np.flatnonzero(is_first).searchsorted(offsets)),
        "shingles": build_list_array(
            hashes[selected].view(np.int64), selected.searchsorted(offsets)
        ),
    }


def _hash_shingles(
    word_hashes: np.ndarray, offsets: np.ndarray, counts: np.ndarray, width: int
) -> np.ndarray:
    """Hash the first ``counts`` shingles of ``width`` words in each text delimited by ``offsets``.

    Each text is zero-padded so that short ones fill a shingle and all shingles can be computed by
    shifting one array.
    """
    padded = np.insert(word_hashes, np.repeat(offsets[1:], width - 1), 0)
    hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for shift in range(width):
        hashes = extend_hashes(hashes, padded[shift : shift + len(hashes)])
    starts = offsets[:-1] + (width - 1) * np.arange(len(counts))
    return hashes[concat_ranges(starts, counts)]


def _build_postings(sets: DataFrame) -> DataFrame:
    return sets.withColumn("shingle", explode("shingles")).drop("shingles")


def _is_within_mismatch_budget(shingles: Column, threshold: Fraction) -> Column:
    """Check whether a set of ``n_shingles`` can match another that lacks ``shingles`` of them."""
    max_distance = 1 - threshold
    return (
        shingles * max_distance.denominator
        <= col("n_shingles") * max_distance.numerator
    )


def _split_isolated_documents(
    texts: DataFrame, documents: DataFrame, width: int, threshold: Fraction
) -> tuple[DataFrame, DataFrame, int]:
    """Return isolated documents' ``n_shingles``, the remaining texts, and the passes those need.

    A document is isolated if its unique shingles exceed the mismatch budget. One hash range is
    enough to prove this for many documents. The rest continue to the next range only if at least
    10% of their text is expected to be pruned, which justifies the extra pass.

    Exact duplicates are removed with the first isolated documents, as dropping them sooner would
    take another join with all texts. Until then, their originals appear to have no unique shingles.
    """
    unique_count = col("own")
    is_single_row = col("rows") == 1
    is_isolated = is_single_row & ~_is_within_mismatch_budget(unique_count, threshold)
    has_duplicates = col("original") == col("doc_id")
    byte_totals = documents.agg(
        F.sum("bytes"), F.sum(when(has_duplicates, col("bytes")))
    )
    corpus_bytes, duplicated_bytes = (total or 0 for total in byte_totals.first())
    bytes_per_pass = max(_LEAST_BYTES_PER_PASS, corpus_bytes * _SHARE_PER_PASS)

    candidates = documents.filter(col("original").isNull() | has_duplicates).drop(
        "original"
    )
    isolated, remaining_texts = [], texts
    for low, high in _LONER_PARTS:
        doc_stats = checkpoint_rows(
            _add_unique_shingle_counts(
                candidates, _build_shingle_sets(remaining_texts, width, (low, high))
            )
        )
        isolated.append(doc_stats.filter(is_isolated).select("doc_id", "n_shingles"))
        candidates = doc_stats.filter(~is_isolated)
        remaining_texts = texts.join(
            prepare_join_side(candidates.select("doc_id")), "doc_id", "left_semi"
        )

        is_likely_isolated = (
            is_single_row
            & ~is_isolated
            & ~_is_within_mismatch_budget(unique_count / high, threshold)
        )
        byte_sums = (
            F.sum(when(condition, col("bytes")))
            for condition in (~is_isolated, is_likely_isolated)
        )
        remaining_bytes, likely_isolated_bytes = (
            total or 0 for total in doc_stats.agg(*byte_sums).first()
        )
        if (
            remaining_bytes <= bytes_per_pass
            or 10 * (likely_isolated_bytes + duplicated_bytes) < remaining_bytes
        ):
            break
        duplicated_bytes = 0
    return (
        reduce(DataFrame.union, isolated),
        remaining_texts,
        max(math.ceil(remaining_bytes / bytes_per_pass), 1),
    )


def _add_unique_shingle_counts(doc_stats: DataFrame, sets: DataFrame) -> DataFrame:
    """Increment each document's ``own`` by its number of shingles that occur once in ``sets``."""
    sums = (F.sum(name).alias(name) for name in ("own", "rows", "bytes"))
    return (
        _build_postings(sets)
        .groupBy("shingle")
        .agg(
            F.count("*").alias("own"),
            *(F.min(c).alias(c) for c in ("doc_id", "n_shingles")),
        )
        .filter(col("own") == 1)
        .unionByName(doc_stats, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(F.max("n_shingles").alias("n_shingles"), *sums)
        .fillna({"own": 0, "n_shingles": 0})
    )


def _prefix_ties(
    texts: DataFrame, width: int, threshold: Fraction, passes: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``n_shingles`` and edges connecting documents with overlapping prefixes.

    Prefix filtering: under a global shingle order, two matching sets share a shingle in their
    prefixes (Chaudhuri et al., 2006). Both get a candidate edge to the smallest id with this
    shingle in its prefix, which avoids enumerating pairs.
    """
    with_row_ids = texts.withColumn("row", monotonically_increasing_id())
    with stored_briefly(with_row_ids) as rows, ExitStack() as stack:
        set_sizes = prefixes = None
        for hash_range in pairwise(index / passes for index in range(passes + 1)):
            with (
                stack.pop_all(),
                stored_briefly(_build_shingle_sets(rows, width, hash_range)) as sets,
                stored_briefly(
                    _find_shared_shingles(sets, hash_range)
                ) as shared_shingles,
            ):
                bundle_counts = _count_shingles_per_bundle(sets, shared_shingles)
                if prefixes is None:
                    set_sizes = checkpoint_rows(sets.select("doc_id", "n_shingles"))
                else:
                    bundle_counts = bundle_counts.unionByName(
                        prefixes, allowMissingColumns=True
                    )
                prefixes = stack.enter_context(
                    stored_briefly(_select_prefixes(bundle_counts, threshold))
                )

        postings = prefixes.filter(col("bundle").isNotNull()).select("bundle", "doc_id")
        edges = with_group_total(postings, ["bundle"], F.min, col("doc_id"), "other")
        return set_sizes, checkpoint_rows(
            edges.select(col("doc_id").alias("node"), "other")
        )


def _find_shared_shingles(sets: DataFrame, part: tuple[float, float]) -> DataFrame:
    """Group the shared shingles of hash range ``part`` into bundles that occur in the same rows.

    ``owners`` is the number of those rows. Each contains all ``count`` shingles of the ``bundle``,
    so only one representative ``shingle`` is returned.
    """
    bundle_id = bit_xor(xxhash64("row", lit(part[0])))
    return (
        _build_postings(sets)
        .groupBy("shingle")
        .agg(F.count("*").alias("owners"), bundle_id.alias("bundle"))
        .filter(col("owners") > 1)
        .groupBy("owners", "bundle")
        .agg(F.count("*").alias("count"), F.min("shingle").alias("shingle"))
    )


def _count_shingles_per_bundle(
    sets: DataFrame, shared_shingles: DataFrame
) -> DataFrame:
    """Return each row's shingle ``count`` per bundle, plus its total under a null bundle."""
    bundles = _build_postings(sets).join(shared_shingles, "shingle").drop("shingle")
    totals = sets.withColumn("count", F.size("shingles")).drop("shingles")
    return bundles.unionByName(totals, allowMissingColumns=True).withColumn(
        "is_new", lit(True)
    )


def _select_prefixes(bundle_counts: DataFrame, threshold: Fraction) -> DataFrame:
    """Select each row's leading bundles, through the first that exceeds the mismatch budget.

    Unique shingles sort first, then bundles by document frequency divided by size. Content shared
    by near duplicates thus precedes boilerplate and shingles shared by chance, so neither of those
    creates candidate edges between ordinary documents.

    ``bundle_counts`` holds this pass's :func:`_count_shingles_per_bundle` output and the previous
    prefixes. The pass's unique shingle count is its total minus its bundled shingles.
    """
    count = col("count")
    is_new = col("is_new")
    is_unique = col("bundle").isNull()
    cost_window = Window.partitionBy("row").orderBy(asc_nulls_first("cost"), "bundle")
    running_window = cost_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = cost_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bundled_count = F.sum(when(is_new & ~is_unique, count).otherwise(0)).over(
        full_window
    )
    return (
        bundle_counts.withColumn("cost", col("owners") / count)
        .withColumns(
            {"bundled": bundled_count, "reached": F.sum(count).over(running_window)}
        )
        .withColumn(
            "count", when(is_new & is_unique, count - col("bundled")).otherwise(count)
        )
        .filter(
            _is_within_mismatch_budget(
                col("reached") - col("bundled") - count, threshold
            )
        )
        .drop("is_new", "cost", "bundled", "reached")
    )


def _find_candidate_components(edges: DataFrame) -> DataFrame:
    """Return documents with a candidate edge to another, each with its component's ``root``."""
    roots = component_roots(_contract_edges(edges.filter(col("node") != col("other"))))
    return checkpoint_rows(
        roots.union(roots.select("root", "root").distinct()).toDF("doc_id", "root")
    )


def _first_regions(texts: DataFrame, islanders: DataFrame, width: int) -> DataFrame:
    return _build_shingle_sets(
        texts.join(prepare_join_side(islanders), "doc_id"), width
    ).select(
        col("root").cast("string").alias("region"),
        lit(False).alias("connected"),
        "doc_id",
        lit(False).alias("guest"),
        "shingles",
    )


def _contract_edges(links: DataFrame) -> DataFrame:
    """Contract bounded groups of edges into star graphs to save passes over the full edge list."""
    num_groups = links.count() // _LINKS_PER_TASK + 1
    grouped = links.withColumn("group", pmod(xxhash64("node"), lit(num_groups)))
    return map_groups(grouped, ["group"], _contract_group, _LINKS)


def _join_regions(
    members: DataFrame, threshold: Fraction, capacity: int, per_cut: int | None = None
) -> DataFrame:
    """Split regions until their primary members fit in a task, then join them within that task.

    Returns checkpointed edges. The recursion is depth-first and splits about ``per_cut`` shingles
    at a time. This defaults to the size of the first split, so replicas do not multiply on disk as
    the recursion deepens.
    """
    large_regions = checkpoint_rows(_large_regions(members, capacity))
    active_members = (
        members.join(broadcast_if_small(large_regions.drop("load")), "region", "left")
        .fillna({"slices": 1, "crowded": False})
        .filter(col("slices") > 0)
    )
    edges = [
        checkpoint_rows(
            _join_leaf_regions(active_members.filter(~col("crowded")), threshold)
        )
    ]
    shingles_to_split = large_regions.filter("crowded").agg(F.sum("load")).first()[0]
    if not shingles_to_split:
        return edges[0]

    per_cut = per_cut or max(shingles_to_split, _LEAST_SHINGLES_PER_CUT)
    bucket = pmod(xxhash64("region"), lit(math.ceil(shingles_to_split / per_cut)))
    for (bucket_id,) in (
        large_regions.filter("crowded").select(bucket).distinct().collect()
    ):
        with stored_briefly(
            _cut(
                active_members.filter("crowded").filter(bucket == bucket_id), threshold
            )
        ) as split:
            edges.append(
                checkpoint_rows(
                    split.filter(col("node").isNotNull()).select("node", "other")
                )
            )
            cells = split.filter(col("node").isNull()).drop("node", "other")
            edges.append(_join_regions(cells, threshold, capacity, per_cut))
    return reduce(DataFrame.union, edges)


def _large_regions(members: DataFrame, capacity: int) -> DataFrame:
    """Return regions whose ``load`` exceeds ``capacity``, with a task count and a split flag.

    A region with no pairs left to compare gets no tasks.
    """
    size = F.size("shingles").cast("bigint")
    is_primary = ~col("guest")
    num_primaries = count_if(is_primary)
    num_replicas = count_if("guest")
    needs_join = (num_primaries > 0) & ((num_replicas > 0) | ~bool_and("connected"))
    needs_split = (
        needs_join & (num_primaries > 1) & (F.sum(when(is_primary, size)) > capacity)
    )
    shingles_to_slice = when(needs_split, F.sum(size)).otherwise(
        F.sum(when(col("guest"), size))
    )
    num_slices = when(
        needs_join, greatest(ceil(shingles_to_slice / capacity), lit(1))
    ).otherwise(0)
    return (
        members.groupBy("region")
        .agg(
            F.sum(size).alias("load"),
            num_slices.alias("slices"),
            needs_split.alias("crowded"),
        )
        .filter(col("load") > capacity)
    )


def _assign_slice() -> Column:
    return pmod(xxhash64("doc_id", "region"), "slices")


def _all_slice_ids() -> Column:
    return sequence(lit(0).cast("bigint"), col("slices") - 1)


def _join_leaf_regions(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Join each region's primary members with one bounded slice of its replicas at a time."""
    slice_ids = when(col("guest"), array(_assign_slice())).otherwise(_all_slice_ids())
    join_slice = partial(_join_region_slice, threshold=threshold)
    sliced = members.withColumn("slice", explode(slice_ids))
    return map_groups(sliced, ["region", "slice"], join_slice, _LINKS)


def _cut(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Split each region once, using the same pivots in every slice. Return edges and members."""
    sample_hash = xxhash64("region", "doc_id")
    pivots = (
        members.filter(~col("guest"))
        .groupBy("region", pmod(sample_hash, lit(_PIVOTS_ACROSS_TASKS)))
        .agg(min_by(struct(*members.columns), sample_hash).alias("drawn"))
        .select("drawn.*")
        .withColumn("pivot", lit(True))
        .withColumn("slice", explode(_all_slice_ids()))
    )
    sliced = members.withColumns({"pivot": lit(False), "slice": _assign_slice()})
    split_slice = partial(_split_region_slice, threshold=threshold)
    return map_groups(
        sliced.union(pivots), ["region", "slice"], split_slice, f"{_LINKS}, {_MEMBERS}"
    )


def _count_edges(
    candidates: DataFrame, threshold: Fraction, capacity: int
) -> DataFrame:
    """Compute ``n_links`` for each document in ``candidates``.

    Identical sets are deduplicated and weighted by document count. Each candidate component is
    partitioned into slices of about ``capacity`` shingles, and a task compares one pair of slices.
    """
    digest = struct(*(xxhash64(lit(n), "shingles").alias(f"half{n}") for n in (0, 1)))
    members = candidates.withColumn("digest", digest)
    weighted_sets = checkpoint_rows(
        members.groupBy("region", "digest", "doc_id")
        .agg(first("shingles").alias("shingles"))
        .groupBy("region", "digest")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("weight"),
            first("shingles").alias("shingles"),
        )
    )
    num_slices = ceil(F.sum(F.size("shingles")) / capacity).alias("slices")
    with_slice_counts = weighted_sets.drop("digest").join(
        weighted_sets.groupBy("region").agg(num_slices), "region"
    )

    def build_join_side(
        is_replica: bool, assigned_col: str, exploded_col: str
    ) -> DataFrame:
        assigned = with_slice_counts.withColumns(
            {"guest": lit(is_replica), assigned_col: _assign_slice()}
        )
        return assigned.withColumn(exploded_col, explode(_all_slice_ids()))

    tiles = build_join_side(False, "slice", "guest_slice").unionByName(
        build_join_side(True, "guest_slice", "slice")
    )
    count_tile = partial(_count_tile_edges, threshold=threshold)
    edge_counts = (
        map_groups(
            tiles,
            ["region", "slice", "guest_slice"],
            count_tile,
            "doc_id bigint, linked bigint",
        )
        .join(weighted_sets.select("doc_id", "digest"), "doc_id")
        .groupBy("digest")
        .agg((F.sum("linked") - 1).alias("n_links"))
    )
    doc_digests = members.select("doc_id", "digest").distinct()
    return checkpoint_rows(doc_digests.join(edge_counts, "digest").drop("digest"))


def _count_tile_edges(rows: pa.Table, threshold: Fraction) -> pa.Table:
    primaries = rows.filter(pc.invert(rows["guest"]))
    replicas = rows.filter(rows["guest"])
    primary_sets, replica_sets = (
        side["shingles"].combine_chunks() for side in (primaries, replicas)
    )
    match_counts = voronoi.sum_neighbour_weights(
        primary_sets, replica_sets, replicas["weight"].to_numpy(), threshold
    )
    return pa.table({"doc_id": primaries["doc_id"].to_numpy(), "linked": match_counts})


def _unpack_region(rows: pa.Table) -> tuple[pa.ListArray, voronoi.Region]:
    members = np.arange(len(rows))
    is_connected = rows["connected"][0].as_py()
    region = voronoi.Region(members, rows["guest"].to_numpy(), is_connected)
    return rows["shingles"].combine_chunks(), region


def _join_region_slice(rows: pa.Table, threshold: Fraction) -> pa.Table:
    return _to_star_edges(
        rows["doc_id"].to_numpy()[voronoi.join_region(*_unpack_region(rows), threshold)]
    )


def _split_region_slice(rows: pa.Table, threshold: Fraction) -> pa.Table:
    pivots = rows.filter(rows["pivot"]).sort_by("doc_id")
    non_pivots = rows.filter(
        pc.invert(pc.is_in(rows["doc_id"], pivots["doc_id"]))
    ).sort_by("doc_id")
    rows = pa.concat_tables([pivots, non_pivots])
    split = voronoi.PivotSplit(*_unpack_region(rows), len(pivots), threshold)
    tables = [_to_star_edges(rows["doc_id"].to_numpy()[split.links()])]
    for index, cell in enumerate(split.cells(_PARTS_ACROSS_TASKS)):
        columns = {
            "region": pa.repeat(f"{rows['region'][0]}.{index}", len(cell.members)),
            "connected": np.full(len(cell.members), cell.connected),
            "doc_id": rows["doc_id"].take(cell.members),
            "guest": cell.is_guest,
            "shingles": rows["shingles"].take(cell.members),
        }
        tables.append(pa.table(columns))
    return pa.concat_tables(tables, promote_options="default")


def _contract_group(links: pa.Table) -> pa.Table:
    return _to_star_edges(
        np.column_stack([links["node"].to_numpy(), links["other"].to_numpy()])
    )


def _to_star_edges(links: np.ndarray) -> pa.Table:
    """Use union-find to connect each document directly to the smallest id in its component."""
    parent: dict[int, int] = {}

    def find_root(node: int) -> int:
        while node in parent:
            parent[node] = parent.get(parent[node], parent[node])
            node = parent[node]
        return node

    for edge in links.tolist():
        low, high = sorted(map(find_root, edge))
        if low != high:
            parent[high] = low
    nodes = np.fromiter(parent, np.int64)
    return pa.table(
        {"node": nodes, "other": np.fromiter(map(find_root, nodes.tolist()), np.int64)}
    )
