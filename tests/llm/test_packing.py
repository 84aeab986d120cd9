"""Tests for splitting, packing and sequence assembly, with bin completion checked against exhaustive search."""

import random
import zlib
from collections import Counter
from itertools import accumulate, groupby

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfpulse.llm import packing, reports
from shelfpulse.llm.bin_completion import (
    best_fit_decreasing,
    complete_bins,
    bin_count_lower_bound,
)
from shelfpulse.llm.tokenizer import resolve_tokenizer_path
from shelfpulse.storage.parquet import create_local_df
from tests.llm.support import EDGE_CASE_TEXTS, documents
from tests.support import collect_sorted_rows

TOKENIZER = resolve_tokenizer_path(reports.TOKENIZER)


def optimal_bin_count(lengths, capacity):
    """Return the minimum bin count by dynamic programming over each subset's best (bin count, last bin load)."""
    best = [(0, capacity)]
    for subset in range(1, 2 ** len(lengths)):
        transitions = (
            (best[subset ^ 1 << item], length)
            for item, length in enumerate(lengths)
            if subset >> item & 1
        )
        best.append(
            min(
                (n, load + size) if load + size <= capacity else (n + 1, size)
                for (n, load), size in transitions
            )
        )
    return best[-1][0]


def assert_valid_packing(bins, lengths, capacity):
    assert sorted(length for bin_items in bins for length in bin_items) == sorted(
        lengths
    )
    assert all(0 < sum(bin_items) <= capacity for bin_items in bins)


def test_bin_completion_is_optimal_even_when_best_fit_is_not():
    rng, num_improved = random.Random(5), 0
    for _ in range(400):
        lengths = [rng.randint(4, 17) for _ in range(rng.randint(6, 10))]
        bins = complete_bins(lengths, 30, steps=10**6)
        assert_valid_packing(bins, lengths, 30)
        assert (
            bin_count_lower_bound(np.bincount(lengths, minlength=31))
            <= len(bins)
            == optimal_bin_count(lengths, 30)
        )
        num_improved += len(bins) < len(best_fit_decreasing(lengths, 30))
    assert num_improved > 10


@settings(deadline=None)
@given(st.lists(st.integers(1, 41), max_size=60), st.integers(0, 200))
def test_step_limited_search_packs_all_items_and_is_no_worse_than_best_fit(
    lengths, steps
):
    bins = complete_bins(lengths, 41, steps)
    assert_valid_packing(bins, lengths, 41)
    assert len(bins) <= len(best_fit_decreasing(lengths, 41))


def test_splits_only_long_documents_with_remainder_in_first_piece(spark):
    docs_df = documents(spark, [None, " a" * 3, " a" * 4, " a" * 7])
    pieces_df = packing.split_into_pieces(
        docs_df, TOKENIZER, end_id=0, capacity=4
    ).drop("token_ids")
    assert collect_sorted_rows(pieces_df) == [
        (0, 0, 0, 1),
        (1, 0, 0, 4),
        (2, 0, 0, 1),
        (2, 1, 1, 4),
        (3, 0, 0, 4),
        (3, 1, 4, 4),
    ]


def test_documents_can_be_reconstructed_from_packed_sequences(spark):
    docs_df = documents(spark, EDGE_CASE_TEXTS * 2).selectExpr(
        "*", "1 AS ids", "2 AS piece", "3 AS length"
    )
    packed_df = packing.pack_pieces(
        packing.split_into_pieces(docs_df, TOKENIZER, 50256, 64), 64, shard_size=500
    )
    sequences = {
        row.sequence_id: row.token_ids
        for row in packing.assemble_sequences(packed_df).collect()
    }
    assert max(map(len, sequences.values())) == 64 * 4
    tokenizer = Tokenizer.from_file(TOKENIZER)
    reconstructed = [
        b"".join(
            sequences[row.sequence_id][4 * row.offset :][: 4 * row.length]
            for row in pieces
        )
        for _, pieces in groupby(sorted(packed_df.collect()), lambda row: row.doc_id)
    ]
    assert reconstructed == [
        np.array([*tokenizer.encode(text or "").ids, 50256], "<u4").tobytes()
        for text in EDGE_CASE_TEXTS * 2
    ]


def test_packs_duplicate_pieces_and_leaves_invalid_lengths_unassigned(spark):
    rows = [
        (1, 0, 5, "a"),
        (1, 0, 5, "a"),
        (None, None, 10, "b"),
        (2, 0, None, "c"),
        (3, 0, 11, "d"),
    ]
    pieces_df = create_local_df(
        spark, rows, "doc_id bigint, piece int, length bigint, shard string"
    )
    packed_df = packing.pack_pieces(pieces_df.selectExpr("*", "'old' AS offset"), 10)
    assert collect_sorted_rows(packed_df, "shard", "offset") == [
        ("a", 0),
        ("a", 5),
        ("b", 0),
        ("c", None),
        ("d", None),
    ]


def test_skewed_doc_id_is_spread_across_shards(spark):
    pieces_df = spark.range(2000).selectExpr(
        "if(id < 1500, NULL, id) AS doc_id", "0 AS piece", "5L AS length"
    )
    assignments = collect_sorted_rows(
        packing.pack_pieces(pieces_df, 10, shard_size=100), "sequence_id", "offset"
    )
    assert len(set(assignments)) == 2000
    assert (
        max(Counter(sequence_id >> 32 for sequence_id, _ in assignments).values()) < 150
    )


def test_report_has_contiguous_offsets_valid_checksums_and_minimal_sequence_count(
    spark, small_dir
):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    pieces = reports.packed_pieces(spark, small_dir).collect()
    texts = collect_sorted_rows(
        reports.read_documents(spark, small_dir), "doc_id", "text"
    )
    token_ids = {
        doc_id: np.array([*tokenizer.encode(text).ids, 0], "<u4")
        for doc_id, text in texts
    }
    assert all(
        row.ids_crc32 == zlib.crc32(token_ids[row.doc_id][row.start :][: row.length])
        for row in pieces
    )
    total_tokens = sum(map(len, token_ids.values()))
    assert sum(row.length for row in pieces) == total_tokens
    assert len({row.sequence_id for row in pieces}) == -(-total_tokens // 2048)
    for _, rows in groupby(
        sorted((row.sequence_id, row.offset, row.length) for row in pieces),
        lambda row: row[0],
    ):
        _, offsets, lengths = zip(*rows, strict=True)
        assert list(offsets) == [0, *accumulate(lengths)][:-1] and sum(lengths) <= 2048
