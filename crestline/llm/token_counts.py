"""Count tokens for a unigram tokenizer using Viterbi search, without materializing the tokens.

An Aho-Corasick automaton yields vocabulary matches ordered by end position. Each position stores
the score and token count of the best segmentation ending there (Kudo, "Subword Regularization",
2018). The rules follow SentencePiece:

- Ties between segmentations are broken in favour of the longer final piece.
- An out-of-vocabulary character is unknown and scores 10 below the lowest-scoring piece. With byte
  fallback it counts as one token per UTF-8 byte; otherwise a run of unknown characters counts as
  one token.

Texts are first split at boundaries that no piece can span, and each distinct part is searched once.
Scores are accumulated in double precision and reset for each part, so rounding error over a long
text does not affect the result.
"""

from functools import partial
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8
from sentencepiece import SentencePieceProcessor

from crestline.llm.batches import (
    WorkerCachedModel,
    lengths_to_offsets,
    split_bytes,
    flatten_bytes,
    map_text_batches,
    to_python_list,
)
from crestline.llm.corpus import repartition_if_small, select_texts
from crestline.llm.tokenizing import WordCache

UNKNOWN_PENALTY = 10.0


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Count each document's tokens using the SentencePiece model at ``model_path``.

    The model provides the normalization rules, pieces and scores, and is treated as a unigram
    vocabulary regardless of its type. The file only needs to exist on the driver. Returns one row
    per input row: ``doc_id``, ``n_bytes`` and ``n_tokens``. Null and empty texts have zero tokens.

    Texts are never truncated. Extra columns and rows with a null id are ignored, and empty input
    returns no rows.
    """
    model = WorkerCachedModel(docs.sparkSession, _load, Path(model_path).read_bytes())
    texts = repartition_if_small(
        select_texts(docs).withColumn("text", make_valid_utf8("text"))
    )
    schema = "doc_id bigint, n_bytes bigint, n_tokens bigint"
    return map_text_batches(texts, partial(_count_batch_tokens, model=model), schema)


class UnigramTokenCounter:
    """Counts the tokens in the highest-scoring segmentation of normalized texts."""

    def __init__(self, scores: dict[str, float], byte_fallback: bool) -> None:
        self._byte_fallback = byte_fallback
        self._unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self._characters = frozenset(piece for piece in scores if len(piece) == 1)
        self._matcher = ahocorasick.Automaton()
        # Byte pairs that must not be split: those within a UTF-8 character or a vocabulary piece.
        self._bound = np.zeros((256, 256), dtype=bool)
        self._bound[:, 0x80:0xC0] = True
        for piece, score in scores.items():
            self._matcher.add_word(piece, (len(piece), score))
            piece_bytes = np.frombuffer(piece.encode(), np.uint8)
            self._bound[piece_bytes[:-1], piece_bytes[1:]] = True
        self._matcher.make_automaton()
        self._memory = WordCache(
            lambda parts: [self._search(part.decode()) for part in parts], pa.int64()
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        data, text_offsets = flatten_bytes(texts)
        is_boundary = np.ones(len(data) + 1, dtype=bool)
        is_boundary[1:-1] = ~self._bound.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        packed_counts = self._memory.answers(split_bytes(data, boundaries)).to_numpy()

        # A run of unknown characters that spans a part boundary still counts as one token.
        part_offsets = np.searchsorted(boundaries, text_offsets)
        continues_unknown = np.zeros(len(packed_counts) + 1, np.int64)
        continues_unknown[1:-1] = packed_counts[:-1] & packed_counts[1:] >> 1 & 1
        continues_unknown[part_offsets] = 0
        return np.diff(
            lengths_to_offsets((packed_counts >> 2) - continues_unknown[:-1])[
                part_offsets
            ]
        )

    def _search(self, part: str) -> int:
        """Run Viterbi search on ``part`` and return its bit-packed token count.

        The layout is ``count << 2 | first_token_is_unknown << 1 | last_token_is_unknown``.
        """
        best_scores = [0.0] + [-np.inf] * len(part)
        packed_counts = [0] * (len(part) + 1)
        matches = self._matcher.iter(part)
        if not self._characters.issuperset(part):
            unknown_matches = [
                (i, (1, None)) for i, c in enumerate(part) if c not in self._characters
            ]
            matches = sorted([*matches, *unknown_matches], key=lambda match: match[0])

        # Matches with the same end arrive longest first, so a strict > keeps the longest on ties.
        for last_idx, (length, score) in matches:
            end = last_idx + 1
            start = end - length
            if score is not None:
                if (path_score := best_scores[start] + score) > best_scores[end]:
                    best_scores[end], packed_counts[end] = (
                        path_score,
                        (packed_counts[start] | 1) + 3,
                    )
            elif (path_score := best_scores[start] + self._unknown_score) > best_scores[
                end
            ]:
                best_scores[end], packed_counts[end] = path_score, self._with_unknown(
                    packed_counts[start], part[start]
                )
        return packed_counts[-1]

    def _with_unknown(self, packed_count: int, character: str) -> int:
        if self._byte_fallback:
            return packed_count + 4 * len(character.encode())
        if packed_count == 0:
            return 4 + 2 + 1
        return packed_count if packed_count & 1 else packed_count + 4 + 1


def _load(model: bytes) -> tuple[SentencePieceProcessor, UnigramTokenCounter]:
    processor = SentencePieceProcessor(model_proto=model)
    piece_ids = range(processor.get_piece_size())
    reserved_checks = (
        processor.is_control,
        processor.is_unknown,
        processor.is_unused,
        processor.is_byte,
    )
    scores = {
        processor.id_to_piece(piece_id): processor.get_score(piece_id)
        for piece_id in piece_ids
        if not any(check(piece_id) for check in reserved_checks)
    }
    return processor, UnigramTokenCounter(
        scores, byte_fallback=any(map(processor.is_byte, piece_ids))
    )


def _count_batch_tokens(rows: pa.RecordBatch, model: WorkerCachedModel) -> dict:
    normalizer, counter = model.get()
    normalized = pa.array(
        map(normalizer.normalize, to_python_list(rows["text"])), pa.large_string()
    )
    return {
        "doc_id": rows["doc_id"],
        "n_bytes": np.diff(flatten_bytes(rows["text"])[1]),
        "n_tokens": counter.count(normalized),
    }
