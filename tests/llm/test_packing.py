"""Test sequence packing against reference best-fit decreasing and with a tokenizer round trip."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from crestline.llm.packing import assemble_sequences, plan_best_fit_runs, pack_pieces
from crestline.llm.queries import PACKING_TOKENIZER, packed_pieces
from crestline.llm.tokenizing import tokenize_into_pieces, get_tokenizer_path
from tests.compare import assert_rows_equal
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, read_table_records


def compute_best_fit_lengths(lengths, capacity):
    """Return the sorted sequence lengths produced by sequential best-fit decreasing packing."""
    sequence_lengths = []
    for length in sorted(lengths, reverse=True):
        candidates = [used for used in sequence_lengths if used + length <= capacity]
        if candidates:
            sequence_lengths[sequence_lengths.index(max(candidates))] += length
        else:
            sequence_lengths.append(length)
    return sorted(sequence_lengths)


def compute_expected_pieces(rows, tokenizer_name, capacity):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
            piece = token_ids[start : start + capacity]
            yield doc_id, piece_index, start, len(piece), piece.tobytes()


def get_contiguous_lengths(placements):
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    return sorted(sequence_lengths.values())


@settings(max_examples=500, deadline=None)
@given(capacity=st.integers(1, 33), lengths=st.lists(st.integers(0, 99), max_size=80))
def test_planned_runs_match_best_fit_decreasing(capacity, lengths):
    lengths = [length % capacity + 1 for length in lengths]
    ranks, placements = Counter(), []
    for run in plan_best_fit_runs(Counter(lengths), capacity):
        assert run.first_rank == ranks[run.length]
        ranks[run.length] += run.pieces
        for sequence, slot in (divmod(i, run.per_sequence) for i in range(run.pieces)):
            offset = run.first_offset + slot * run.length
            placements.append((run.first_sequence + sequence, offset, run.length))
    assert ranks == Counter(lengths)
    assert get_contiguous_lengths(placements) == compute_best_fit_lengths(
        lengths, capacity
    )


def test_plan_size_is_bounded_for_a_trillion_pieces():
    counts = {length: 10**11 // length for length in range(1, 2049)}
    runs = list(plan_best_fit_runs(counts, 2048))
    assert sum(run.pieces for run in runs) == sum(counts.values())
    assert len(runs) < 20_000


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_sequences_preserve_all_tokens_of_edge_case_texts(spark, name):
    texts = [*EDGE_CASE_TEXTS, "a\x01 \x01 b", "a " * 15, "a " * 16]
    texts += ["Lengthy" * 3000, "many words, " * 5000]
    rows = [*enumerate(texts), (0, texts[0])]
    pieces_df = tokenize_into_pieces(
        create_documents_df(spark, rows),
        get_tokenizer_path(name),
        capacity=16,
        end_id=0,
    )
    packed_df = pack_pieces(pieces_df.selectExpr("*", "'taken' AS offset"), capacity=16)
    assert_rows_equal(
        packed_df.drop("sequence_id", "offset"), compute_expected_pieces(rows, name, 16)
    )

    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert max(map(len, sequences.values())) == 4 * 16
    for row in packed_df.collect():
        assert sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)


@pytest.mark.usefixtures("many_partitions")
def test_distributed_packing_matches_global_best_fit_on_sample_corpus(
    spark, sample_dir
):
    rows = [(row["doc_id"], row["text"]) for row in read_table_records(sample_dir)]
    expected_pieces = compute_expected_pieces(rows, PACKING_TOKENIZER, 2048)
    packed_df = packed_pieces(spark, sample_dir)
    assert_rows_equal(
        packed_df.drop("sequence_id", "offset"),
        [(*p[:4], zlib.crc32(p[4])) for p in expected_pieces],
    )
    placements = packed_df.select("sequence_id", "offset", "length").collect()
    assert get_contiguous_lengths(placements) == compute_best_fit_lengths(
        [row.length for row in placements], 2048
    )


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 8"):
        pack_pieces(
            spark.createDataFrame([(3,), (length,)], "length bigint"), capacity=8
        )
