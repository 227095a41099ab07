"""Test that bin completion is optimal on small inputs and that sequence packing is lossless."""

import random
import zlib
from collections import defaultdict
from functools import cache

import numpy as np
import pytest

from starword.llm import queries
from starword.llm.bin_completion import best_fit_decreasing, pack_by_bin_completion
from starword.llm.packing import assemble_sequences, pack_pieces, tokenize_pieces
from tests.conftest import read_sample_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    to_document_rows,
    generate_text,
    encode_text,
    write_table,
)
from tests.support import assert_same_rows, create_df


def min_bin_count(sizes: list[int], capacity: int) -> int:
    @cache
    def solve(remaining: tuple[int, ...], free_space: int) -> int:
        counts = []
        for i, size in enumerate(remaining):
            rest = remaining[:i] + remaining[i + 1 :]
            fits = size <= free_space
            counts.append(
                solve(rest, free_space - size)
                if fits
                else 1 + solve(rest, capacity - size)
            )
        return min(counts, default=0)

    return solve(tuple(sorted(sizes)), 0)


def assert_contiguous_packing(rows, capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def test_solves_small_instances_optimally():
    rng, better_than_best_fit = random.Random(1), 0
    for _ in range(400):
        capacity = rng.randrange(10, 60)
        low, high = rng.choice([(1, capacity), (capacity // 5, capacity // 2)])
        sizes = [rng.randint(low, high) for _ in range(rng.randrange(10))]
        bins = pack_by_bin_completion(sizes, capacity, max_steps=10**6)
        assert sorted(sum(bins, ())) == sorted(sizes) and all(
            sum(b) <= capacity for b in bins
        )
        assert len(bins) == min_bin_count(sizes, capacity)
        better_than_best_fit += len(bins) < len(best_fit_decreasing(sizes, capacity))
    assert better_than_best_fit > 0


@pytest.mark.parametrize("low, high", [(600, 1900), (800, 2800), (500, 520)])
def test_beats_best_fit_on_large_instances_and_falls_back_with_zero_steps(low, high):
    rng = random.Random(1)
    sizes = [rng.randint(low, high) for _ in range(3000)]
    best_fit_bins = best_fit_decreasing(sizes, 4096)
    assert pack_by_bin_completion(sizes, 4096, max_steps=0) == best_fit_bins
    bins = pack_by_bin_completion(sizes, 4096, max_steps=400 * len(sizes))
    assert sorted(sum(bins, ())) == sorted(sizes) and max(map(sum, bins)) <= 4096
    assert len(bins) < 0.99 * len(best_fit_bins)


def test_pieces_match_reference_on_sample_and_edge_case_documents(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, "a " * 4095, "a " * 4096, generate_text(1, 5000)]
    rows = read_sample_rows("sf0.001", "documents") + to_document_rows(texts) * 2
    actual = queries.packed_pieces(spark, write_table(tmp_path, rows)).collect()
    expected = []
    for doc_id, text, *_ in rows:
        ids = np.array([*encode_text(queries.PACKING_TOKENIZER, text), 1], "<u4")
        for piece_index, start in enumerate(range(0, len(ids), 4096)):
            piece_ids = ids[start : start + 4096]
            expected.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    len(piece_ids),
                    zlib.crc32(piece_ids.tobytes()),
                )
            )
    assert_same_rows([row[:5] for row in actual], expected)
    assert assert_contiguous_packing(actual, 4096) == -(
        -sum(row.length for row in actual) // 4096
    )


def test_sequences_from_multiple_groups_round_trip_all_documents(spark):
    texts = [generate_text(seed, seed % 12) for seed in range(200)]
    pieces_df = tokenize_pieces(
        create_df(spark, enumerate(texts), TEXT_SCHEMA), "byte_bpe_50k.json", 50256, 64
    )
    ids_by_doc = {}
    for row in assemble_sequences(
        pack_pieces(pieces_df, 64, group_pieces=50)
    ).collect():
        pieces = np.split(np.frombuffer(row.ids, "<u4"), row.offsets[1:])
        ids_by_doc |= {
            doc_id: piece.tolist() for doc_id, piece in zip(row.doc_ids, pieces)
        }
    assert ids_by_doc == {
        n: [*encode_text("byte_bpe_50k.json", t), 50256] for n, t in enumerate(texts)
    }


def test_distributes_duplicates_across_groups_and_leaves_invalid_pieces_unassigned(
    spark,
):
    rows = [(3, "old", 1)] * 600 + [(None, "old", 2), (0, "old", 2), (10, "old", 2)]
    pieces_df = create_df(spark, rows, "length int, offset string, group int")
    packed_df = pack_pieces(pieces_df, 9, group_pieces=100)
    assert packed_df.columns == ["length", "offset", "group", "sequence_id"]
    actual = packed_df.collect()
    assert [(row.sequence_id, row.offset) for row in actual if row.group == 2] == [
        (None, None)
    ] * 3
    assigned_rows = [row for row in actual if row.group == 1]
    assert (
        len(assigned_rows) == 600
        and 200 <= assert_contiguous_packing(assigned_rows, 9) < 206
    )
    assert len({row.sequence_id >> 24 for row in assigned_rows}) == 7
