"""Language identification by cross-parsing entropy.

Following Ziv and Merhav, "A Measure of Relative Entropy between Individual Sequences" (1993), a
text is parsed greedily into the longest phrases that occur in a sample of a language. The phrases
per byte, times the logarithm of the sample's length, estimate the text's cross-entropy under that
language, and the language with the lowest estimate is predicted. A suffix automaton of each sample
finds the longest matches.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    least,
    length,
    lit,
    make_valid_utf8,
    row_number,
    sequence,
    sort_array,
    struct,
    substr,
    when,
    xxhash64,
)

from crestline.llm.batches import (
    WorkerCachedModel,
    lengths_to_offsets,
    flatten_bytes,
    map_text_batches,
    concat_ranges,
)
from crestline.llm.corpus import repartition_if_small, select_texts, exclude_documents

UNDETERMINED = "und"
SAMPLE_BYTES = 64 * 1024
MAX_LANGUAGES = 256

# Parsing is vectorized over chunks (lanes) of this many bytes. A phrase cannot span two chunks.
LANE_BYTES = 512

_EXCERPT_BYTES = 256
_SPACE = ord(" ")
_LETTERS_ONLY = bytes(b if b > 127 or chr(b).isalpha() else _SPACE for b in range(256))


def sample_languages(
    labelled_docs: DataFrame, sample_bytes: int = SAMPLE_BYTES
) -> dict[str, bytes]:
    """Build the model by sampling up to ``sample_bytes`` of text for each non-null ``lang``.

    A sample consists of short excerpts from as many documents as possible. Documents are selected
    by a hash of their id, and excerpts from anywhere in them by a hash of their offset. Texts
    without letters are ignored. A worker needs about 250 bytes of memory per sampled byte. Raises
    ``ValueError`` if there are more than ``MAX_LANGUAGES`` labels.
    """
    max_excerpts = max(sample_bytes // _EXCERPT_BYTES, 1)
    language_window = Window.partitionBy("lang")
    starts = sequence(lit(1), length("text"), lit(_EXCERPT_BYTES))
    # Shift the last excerpt back so that a short remainder does not count as a full excerpt.
    start = least("start", greatest(length("text") - _EXCERPT_BYTES + 1, lit(1)))
    excerpt = substr("text", start, lit(_EXCERPT_BYTES)).alias("excerpt")
    document_window = Window.partitionBy("lang", "drawn").orderBy("place", "excerpt")
    rows = (
        _sample_texts_per_language(labelled_docs, 2 * max_excerpts + 64)
        .withColumn("drawn", row_number().over(language_window.orderBy("lot", "text")))
        .filter(col("drawn") <= max_excerpts)
        .withColumn("start", explode(starts))
        .select("lang", "drawn", xxhash64("lot", "start").alias("place"), excerpt)
        .withColumn("pick", row_number().over(document_window))
        .groupBy("lang", "excerpt")
        .agg(F.min(struct("pick", "drawn")).alias("turn"))
        .withColumn("rank", row_number().over(language_window.orderBy("turn")))
        .filter(col("rank") <= max_excerpts)
        .groupBy("lang")
        .agg(sort_array(collect_list("excerpt")).alias("excerpts"))
        .collect()
    )
    texts = {row.lang: b" ".join(row.excerpts).decode(errors="ignore") for row in rows}
    return {
        lang: normalize(pa.array([texts[lang]]))[0].tobytes() for lang in sorted(texts)
    }


def identify_languages(docs: DataFrame, samples: dict[str, bytes]) -> DataFrame:
    """Predict the language of each text using the output of ``sample_languages``.

    Returns one row per input row: ``doc_id``, ``lang_pred``, ``score`` (the prediction's
    confidence, from 0 to 1) and its cross-entropy in ``bits_per_byte``. A text that is null or has
    no letters gets ``und``, 0 and null, as does every text if there are no samples. Ties go to the
    language whose name sorts first.

    Texts are never truncated. Other columns and rows with a null id are ignored, and empty input
    returns no rows.
    """
    parsers = WorkerCachedModel(docs.sparkSession, _build_parsers, samples)
    texts = repartition_if_small(
        select_texts(docs).withColumn("text", make_valid_utf8("text"))
    )
    schema = "doc_id bigint, lang_pred string, score double, bits_per_byte double"
    flagged_texts = texts.withColumn("has_letter", col("text").rlike(r"\p{L}"))
    return map_text_batches(
        flagged_texts, partial(_identify_batch, parsers=parsers), schema
    )


def filter_by_language(
    docs: DataFrame,
    samples: dict[str, bytes],
    *,
    min_score: float = 0.5,
    languages: list[str] | None = None,
) -> DataFrame:
    """Drop documents whose predicted language is not in ``languages`` or is below ``min_score``."""
    is_allowed = col("lang_pred").isin(
        list(samples) if languages is None else languages
    )
    rejected = identify_languages(docs, samples).filter(
        ~is_allowed | (col("score") < min_score)
    )
    return exclude_documents(docs, rejected)


def normalize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase and collapse ASCII non-letter runs to one space. Return bytes and text offsets."""
    data, offsets = flatten_bytes(pc.utf8_lower(texts))
    data = np.frombuffer(data.tobytes().translate(_LETTERS_ONLY), np.uint8)
    is_extra_space = np.zeros(len(data) + 1, dtype=bool)
    is_extra_space[1:-1] = (data[1:] == _SPACE) & (data[:-1] == _SPACE)
    is_extra_space[offsets] = False
    return data[~is_extra_space[:-1]], offsets - np.searchsorted(
        np.flatnonzero(is_extra_space), offsets
    )


class CrossParser:
    """A sample's suffix automaton, stored as one transition table that restarts on a mismatch."""

    def __init__(self, sample: bytes) -> None:
        self.bits_per_phrase = float(np.log2(max(len(sample), 256)))
        alphabet = sorted(set(sample))
        self._columns = np.zeros(256, np.int32)
        self._columns[alphabet] = np.arange(1, len(alphabet) + 1)

        transitions = _build_suffix_automaton(
            self._columns[np.frombuffer(sample, np.uint8)].tolist()
        )
        table = np.zeros((len(transitions), len(alphabet) + 1), np.int32)
        for state, edges in enumerate(transitions):
            for column, target in edges.items():
                table[state, column] = target
        # An entry is twice the next state's offset in the table, plus 1 if a new phrase begins.
        starts_phrase = table == 0
        starts_phrase[0] = True
        table = np.where(starts_phrase, table[0], table)
        self._table = (2 * table.shape[1] * table + starts_phrase).ravel()

    def phrases(self, steps: list[np.ndarray]) -> np.ndarray:
        """Count the phrases in each lane. Each step holds the next byte of every active lane."""
        states = np.zeros(len(steps[0]), np.int32)
        counts = np.zeros(len(steps[0]), np.int32)
        for step in steps:
            entries = self._table.take(states[: len(step)] + self._columns.take(step))
            counts[: len(step)] += entries & 1
            states = entries >> 1
        return counts


def count_phrases(
    data: np.ndarray, offsets: np.ndarray, parsers: list[CrossParser]
) -> np.ndarray:
    """Count the phrases in each normalized text (rows) under each parser (columns)."""
    lane_counts = -(-np.diff(offsets) // LANE_BYTES)
    text_indices = np.repeat(np.arange(len(lane_counts)), lane_counts)
    starts = offsets[text_indices] + LANE_BYTES * concat_ranges(
        np.zeros_like(lane_counts), lane_counts
    )
    lengths = np.minimum(offsets[text_indices + 1] - starts, LANE_BYTES)

    longest_first = np.argsort(-lengths, kind="stable")
    text_indices, starts = text_indices[longest_first], starts[longest_first]
    active_counts = (
        len(lengths) - lengths_to_offsets(np.bincount(lengths, minlength=2))[1:-1]
    )
    steps = [
        data.take(starts[:count] + position)
        for position, count in enumerate(active_counts)
    ]
    return np.column_stack(
        [np.bincount(text_indices, p.phrases(steps), len(lane_counts)) for p in parsers]
    )


def _sample_texts_per_language(
    labelled_docs: DataFrame, target_count: int
) -> DataFrame:
    """Sample about ``target_count`` texts per language during the scan to avoid oversized tasks."""
    valid_docs = labelled_docs.filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    )
    counts = valid_docs.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"The column lang holds more than {MAX_LANGUAGES} languages.")
    sample_rates = (
        when(col("lang") == lang, target_count / count) for lang, count in counts
    )
    hashed_docs = valid_docs.select(
        "lang", xxhash64("doc_id").alias("lot"), col("text").cast("binary")
    )
    return hashed_docs.filter(
        col("lot") / 2.0**64 + 0.5 <= coalesce(*sample_rates, lit(0.0))
    )


def _build_suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Return each state's transitions, using the online construction of Blumer et al. (1985)."""
    transitions = [{}]
    suffix_links = [-1]
    lengths = [0]
    last = 0
    for symbol in symbols:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        lengths.append(lengths[state] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = suffix_links[last] = transitions[state][symbol]
        if lengths[target] > lengths[state] + 1:
            clone = len(transitions)
            transitions.append(dict(transitions[target]))
            suffix_links.append(suffix_links[target])
            lengths.append(lengths[state] + 1)
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and transitions[state].get(symbol) == target:
                transitions[state][symbol] = clone
                state = suffix_links[state]
    return transitions


def _build_parsers(samples: dict[str, bytes]) -> dict[str, CrossParser]:
    return {lang: CrossParser(samples[lang]) for lang in sorted(samples)}


def _identify_batch(rows: pa.RecordBatch, parsers: WorkerCachedModel) -> dict:
    parsers_by_lang = parsers.get() or {UNDETERMINED: CrossParser(b"")}
    is_undetermined = ~rows["has_letter"].to_numpy(zero_copy_only=False) | (
        not parsers.get()
    )
    data, offsets = normalize(rows["text"])
    bits_per_phrase = np.array(
        [parser.bits_per_phrase for parser in parsers_by_lang.values()]
    )
    bits = (
        count_phrases(data, offsets, list(parsers_by_lang.values())) * bits_per_phrase
    )

    # Softmax: each extra phrase a language needs over the predicted one divides its odds by e.
    min_bits = bits.min(axis=1)
    score = 1 / np.exp((min_bits[:, None] - bits) / bits_per_phrase.max()).sum(axis=1)
    predicted_indices = np.where(
        is_undetermined, len(parsers_by_lang), bits.argmin(axis=1)
    )
    return {
        "doc_id": rows["doc_id"],
        "lang_pred": pa.array([*parsers_by_lang, UNDETERMINED]).take(predicted_indices),
        "score": np.where(is_undetermined, 0.0, score),
        "bits_per_byte": pa.array(
            min_bits / np.maximum(np.diff(offsets), 1), mask=is_undetermined
        ),
    }
