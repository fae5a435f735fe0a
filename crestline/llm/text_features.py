"""Document-level text features for quality filtering in any whitespace-delimited language."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from crestline.llm.batches import (
    WHITESPACE,
    Words,
    lengths_to_offsets,
    extend_hashes,
    flatten_bytes,
    build_list_array,
    map_text_batches,
)
from crestline.llm.corpus import repartition_if_small, select_texts

_BYTE_CLASSES = {
    "capital_bytes": string.ascii_uppercase.encode(),
    "digit_bytes": string.digits.encode(),
    "stop_bytes": b".",
    "comma_bytes": b",;:",
    "emphasis_bytes": b"!?",
    "symbol_bytes": b"#$%&*+=@^~",
    "markup_bytes": b"<>[]{}|\\/_`",
    "space_bytes": b" \t",
    "line_end_bytes": b"\n",
}

# All features after the first three are square roots of byte or word fractions.
FEATURES = (
    "log_words",
    "few_words",
    "log_word_length",
    *_BYTE_CLASSES,
    "short_words",
    "long_words",
    "unlettered_words",
    "doubled_words",
    "repeated_words",
    "repeated_trigrams",
)

_CLASS_OF_BYTE = bytes(
    next(
        (
            class_id
            for class_id, members in enumerate(_BYTE_CLASSES.values(), 1)
            if byte in members
        ),
        0,
    )
    for byte in range(256)
)
_IS_LETTER = np.array([byte > 127 or chr(byte).isalpha() for byte in range(256)])


def extract_text_features(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and a ``features`` array, in ``FEATURES`` order, for each input row."""
    texts = repartition_if_small(select_texts(docs, "binary"))
    return map_text_batches(
        texts, _extract_batch_features, "doc_id bigint, features array<float>"
    )


def _extract_batch_features(rows: pa.RecordBatch) -> dict:
    data, text_offsets = flatten_bytes(rows["text"])
    words = Words.split(rows["text"], WHITESPACE)
    word_counts = np.diff(words.bounds)
    word_lengths = words.ends - words.starts
    row_idx = np.repeat(np.arange(len(rows), dtype=np.uint64), word_counts)

    def mean_over_words(values: np.ndarray) -> np.ndarray:
        return np.diff(lengths_to_offsets(values)[words.bounds]) / np.maximum(
            word_counts, 1
        )

    word_ids = words.values.dictionary_encode().indices.to_numpy().astype(np.uint64)
    doc_word_keys = row_idx << np.uint64(32) | word_ids
    trigram_hashes = extend_hashes(doc_word_keys, np.uint64(0))
    for lag in (1, 2):
        trigram_hashes[lag:] = extend_hashes(
            trigram_hashes[lag:],
            (word_ids[:-lag] + np.uint64(1)) * (row_idx[lag:] == row_idx[:-lag]),
        )
    starts_with_letter = _IS_LETTER[data[words.starts]]
    word_flags = [
        starts_with_letter & (word_lengths <= 3),
        word_lengths >= 20,
        ~starts_with_letter,
        _equals_previous(doc_word_keys),
        _equals_previous(np.sort(doc_word_keys)),
        _equals_previous(
            np.sort(row_idx << np.uint64(44) | trigram_hashes >> np.uint64(20))
        ),
    ]
    fractions = np.column_stack(
        [_byte_class_fractions(data, text_offsets), *map(mean_over_words, word_flags)]
    )
    size_features = [
        np.log1p(word_counts),
        1 / np.sqrt(1 + word_counts),
        np.log1p(mean_over_words(word_lengths)),
    ]
    feature_matrix = np.column_stack([*size_features, np.sqrt(fractions)]).astype(
        np.float32
    )
    offsets = len(FEATURES) * np.arange(len(rows) + 1)
    return {
        "doc_id": rows["doc_id"],
        "features": build_list_array(feature_matrix.ravel(), offsets),
    }


def _byte_class_fractions(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    text_lengths = np.diff(offsets)
    num_classes = len(_BYTE_CLASSES) + 1
    class_ids = np.frombuffer(data.tobytes().translate(_CLASS_OF_BYTE), np.uint8)
    flat_idx = (
        np.repeat(num_classes * np.arange(len(text_lengths)), text_lengths) + class_ids
    )
    counts = np.bincount(flat_idx, minlength=num_classes * len(text_lengths)).reshape(
        -1, num_classes
    )
    return counts[:, 1:] / np.maximum(text_lengths, 1)[:, None]


def _equals_previous(values: np.ndarray) -> np.ndarray:
    mask = np.zeros(len(values), dtype=bool)
    mask[1:] = values[1:] == values[:-1]
    return mask
