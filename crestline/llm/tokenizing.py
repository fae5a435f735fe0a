"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import json
import os
from collections.abc import Callable
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8
from tokenizers import Tokenizer

from crestline.llm.batches import (
    WHITESPACE,
    WorkerCachedModel,
    Words,
    lengths_to_offsets,
    split_bytes,
    flatten_bytes,
    map_text_batches,
    concat_ranges,
    to_python_list,
)
from crestline.llm.corpus import repartition_if_small, select_texts

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
MAX_CACHED_WORDS = 600_000

_TOKEN_ID_DTYPE = np.dtype("<u4")
_MAX_CACHED_WORD_LENGTH = 32
_WORDS_PER_CALL = 256
_WORD_SEPARATOR = b" \x01 "

# Tokenizer steps that never cross a whitespace boundary, and those that also drop whitespace.
_WORD_LOCAL_STEPS = {"NFC", "NFD", "Lowercase", "StripAccents", "Punctuation", "Digits"}
_SPACE_DROPPING_STEPS = {"Whitespace", "WhitespaceSplit", "BertPreTokenizer"}
_SPACE_DROPPING_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def get_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise ValueError(
            f"Set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {filename}."
        )
    return str(Path(directory, filename))


class WordCache:
    """A bounded cache of the per-word results of ``compute``, which have the Arrow type ``kind``.

    It is backed by an Arrow table, which uses a fifth of the memory of a dict. When it is full, the
    newer half is evicted: frequent words are seen early, so they are in the older half.
    """

    def __init__(
        self,
        compute: Callable[[list], list],
        kind: pa.DataType,
        size: int = MAX_CACHED_WORDS,
    ) -> None:
        self._compute = compute
        self._kind = kind
        self._size = size
        self._known = self._computed(pa.array([], pa.binary()))

    def answers(self, words: pa.Array) -> pa.Array:
        """Return the result for each of ``words``, computing only the cache misses."""
        encoded = words.dictionary_encode()
        distinct = encoded.dictionary
        hits = self._known.filter(pc.is_in(self._known["word"], distinct))
        misses = self._computed(
            distinct.filter(pc.invert(pc.is_in(distinct, hits["word"])))
        )

        retained = (
            self._known[: self._size // 2]
            if len(self._known) > self._size
            else self._known
        )
        cacheable = misses.filter(
            pc.less_equal(pc.binary_length(misses["word"]), _MAX_CACHED_WORD_LENGTH)
        )
        self._known = (
            pa.concat_tables([retained, cacheable]) if len(cacheable) else retained
        )

        lookup = pa.concat_tables([hits, misses])
        results = (
            lookup["answer"]
            .combine_chunks()
            .take(pc.index_in(distinct, lookup["word"]))
        )
        return results.take(encoded.indices)

    def _computed(self, words: pa.Array) -> pa.Table:
        results = pa.array(self._compute(to_python_list(words)), self._kind)
        return pa.table({"word": words, "answer": results})


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, *, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it every ``capacity`` tokens.

    ``tokenizer_path`` is a JSON file in the ``tokenizers`` library's format; only the driver
    needs it. Returns one row per piece: ``doc_id``, ``piece`` (0-based), ``start`` (token offset in
    the document), ``length``, and ``ids`` as little-endian unsigned 32-bit integers. A null or
    empty text yields one piece containing only ``end_id``. Input rows are not deduplicated.

    Texts are never truncated. Other columns and rows with a null id are ignored, and an empty
    input yields no rows.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1.")
    encoder = WorkerCachedModel(
        docs.sparkSession, _CachingEncoder, Path(tokenizer_path).read_text("utf-8")
    )
    texts = repartition_if_small(
        select_texts(docs).withColumn("text", make_valid_utf8("text"))
    )
    tokenize = partial(
        _tokenize_batch, encoder=encoder, capacity=capacity, end_id=end_id
    )
    return map_text_batches(
        texts, tokenize, "doc_id long, piece int, start long, length long, ids binary"
    )


def _tokenize_batch(
    rows: pa.RecordBatch, encoder: WorkerCachedModel, capacity: int, end_id: int
) -> dict:
    ids, offsets = encoder.get().encode(rows["text"])
    ids = np.insert(ids, offsets[1:], end_id)
    token_counts = np.diff(offsets) + 1
    piece_counts = -(-token_counts // capacity)
    row = np.repeat(np.arange(len(rows)), piece_counts)
    piece = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    lengths = np.minimum(token_counts[row] - piece * capacity, capacity)
    return {
        "doc_id": rows["doc_id"].take(row),
        "piece": piece.astype(np.int32),
        "start": piece * capacity,
        "length": lengths,
        "ids": split_bytes(ids, _TOKEN_ID_DTYPE.itemsize * lengths_to_offsets(lengths)),
    }


class _CachingEncoder:
    """A tokenizer that caches token ids per word when words can be encoded independently."""

    def __init__(self, config_json: str) -> None:
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(config_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _words_are_independent(json.loads(config_json))
        self._memory = WordCache(self._encode_words, pa.large_binary())
        (self._marker,) = self._encode_whole([_WORD_SEPARATOR.decode()])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and the offsets that delimit each text."""
        if not self._by_word:
            ids = self._encode_whole(to_python_list(texts))
            return np.concatenate(ids), lengths_to_offsets(
                np.fromiter(map(len, ids), np.int64)
            )
        words = Words.split(texts, WHITESPACE, lower=False)
        data, offsets = flatten_bytes(self._memory.answers(words.values))
        return (
            data.view(_TOKEN_ID_DTYPE),
            offsets[words.bounds] // _TOKEN_ID_DTYPE.itemsize,
        )

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        batches = (
            words[i : i + _WORDS_PER_CALL]
            for i in range(0, len(words), _WORDS_PER_CALL)
        )
        return [ids for batch in batches for ids in self._encode_joined(batch)]

    def _encode_joined(self, words: list[bytes]) -> list[bytes]:
        """Encode ``words`` as one delimited text, or individually if the separator is ambiguous."""
        (ids,) = self._encode_whole([_WORD_SEPARATOR.join([*words, b""]).decode()])
        separator_indices = np.flatnonzero(np.isin(ids, self._marker)).tolist()
        if len(self._marker) != 1 or len(separator_indices) != len(words):
            return [
                token_ids.tobytes()
                for token_ids in self._encode_whole([word.decode() for word in words])
            ]
        return [
            ids[prev + 1 : end].tobytes()
            for prev, end in pairwise([-1, *separator_indices])
        ]

    def _encode_whole(self, texts: list[str]) -> list[np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(encoding.ids, _TOKEN_ID_DTYPE) for encoding in encodings]


def _words_are_independent(config: dict) -> bool:
    """Return whether ``config`` guarantees that per-word encoding matches whole-text encoding."""
    steps = [
        *_flatten_steps(config["normalizer"]),
        *_flatten_steps(config["pre_tokenizer"]),
    ]
    has_whitespace_tokens = any(
        len(token["content"].split()) != 1 for token in config["added_tokens"]
    )
    for step in steps:
        if _drops_whitespace(step):
            return not has_whitespace_tokens
        collapses_whitespace = (
            step.get("pattern") == {"Regex": r"\s+"} and step.get("content") == " "
        )
        if step["type"] not in _WORD_LOCAL_STEPS and not collapses_whitespace:
            return False
    return False


def _drops_whitespace(step: dict) -> bool:
    keeps_matches = step.get("behavior") == "Removed" and step.get("invert")
    drops_by_pattern = keeps_matches and step["pattern"] == {
        "Regex": _SPACE_DROPPING_PATTERN
    }
    return bool(drops_by_pattern) or step["type"] in _SPACE_DROPPING_STEPS


def _flatten_steps(step: dict | None) -> list[dict]:
    if step is None or step["type"] != "Sequence":
        return [step] if step else []
    children = step.get("normalizers") or step.get("pretokenizers") or []
    return [leaf for child in children for leaf in _flatten_steps(child)]
