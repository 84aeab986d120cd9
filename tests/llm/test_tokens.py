"""Tests for token counting, encoding and decoding against the tokenizers and tiktoken libraries."""

import base64
import hashlib
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfpulse.llm import byte_bpe, reports
from shelfpulse.llm.token_counts import TokenCounter, count_merges, count_tokens
from shelfpulse.llm.tokenizer import Encoder, SegmentCache, resolve_tokenizer_path
from shelfpulse.storage.parquet import create_local_df
from tests.llm.support import EDGE_CASE_TEXTS, documents, collect_ordered_values
from tests.support import collect_sorted_rows

DEFINITION = resolve_tokenizer_path(reports.TOKENIZER)
RANKS = resolve_tokenizer_path(reports.MULTILINGUAL_RANKS)
# Pre-tokenization regex used with the BPE rank files.
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
FRAGMENTS = [
    *" \n\t  \x1f.,!'\"aeé1я日📚",
    "  ",
    "the",
    "'s",
    "'ll",
    "aaa",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join),
    min_size=1,
    max_size=4,
)

reference_tokenizer = cache(lambda: Tokenizer.from_file(DEFINITION))
counter = cache(TokenCounter)
encoder = cache(Encoder)


@cache
def by_ranks() -> tiktoken.Encoding:
    lines = map(bytes.split, Path(RANKS).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_merges_lowest_rank_first_and_leftmost_on_ties():
    assert count_merges("abc", {("b", "c"): 0, ("a", "b"): 1, ("ab", "c"): 2}) == 1
    assert count_merges("abc", {("a", "b"): 0, ("b", "c"): 1, ("ab", "c"): 2}) == 2
    assert count_merges("aaab", {("a", "a"): 0, ("a", "b"): 1}) == 2
    assert count_merges("", {}) == count_merges("a", {}) == 0


@settings(max_examples=500, deadline=None)
@given(TEXTS)
def test_segmentation_does_not_change_tokens(texts):
    expected = [reference_tokenizer().encode(text).ids for text in texts]
    assert counter(DEFINITION).count(pa.array(texts)).to_pylist() == list(
        map(len, expected)
    )
    assert encoder(DEFINITION).ids(pa.array(texts)).to_lists().to_pylist() == expected
    assert encoder(RANKS).ids(pa.array(texts)).to_lists().to_pylist() == list(
        map(by_ranks().encode_ordinary, texts)
    )


def test_full_cache_evicts_entries_and_returns_correct_results():
    segment_cache = SegmentCache(capacity=4)
    cache_misses = []
    for segments in ("abcd", "efa", "abc"):
        results = segment_cache.results(
            list(segments),
            lambda uncached: cache_misses.extend(uncached) or map(str.upper, uncached),
        )
        assert results == list(segments.upper())
    assert cache_misses == list("abcdefc")


def test_edge_case_token_counts_match_reference(spark):
    counts_df = count_tokens(documents(spark, EDGE_CASE_TEXTS), DEFINITION)
    assert collect_ordered_values(counts_df, "n_tokens") == [
        len(reference_tokenizer().encode(text or "")) for text in EDGE_CASE_TEXTS
    ]


def test_ids_and_offsets_match_reference_and_text_round_trips(spark):
    decoded_df = byte_bpe.decode(
        byte_bpe.encode(documents(spark, EDGE_CASE_TEXTS), DEFINITION), DEFINITION
    )
    for row in decoded_df.collect():
        expected = reference_tokenizer().encode(row.text or "")
        assert row.token_ids == expected.ids
        assert (
            list(zip(row.token_starts, row.token_ends, strict=True)) == expected.offsets
        )
        assert (row.decoded_text, row.decoded_bytes) == (
            row.text or "",
            (row.text or "").encode(),
        )


def test_decode_replaces_truncated_characters_and_unknown_ids(spark):
    emoji_ids = reference_tokenizer().encode("📚").ids
    id_lists = [emoji_ids, emoji_ids[:-1], [None, -1, 10**6], [], None]
    decoded_df = byte_bpe.decode(
        create_local_df(spark, enumerate(id_lists), "doc_id int, token_ids array<int>"),
        DEFINITION,
    )
    assert collect_ordered_values(decoded_df, "decoded_text") == [
        "📚",
        "�",
        "�" * 3,
        "",
        "",
    ]
    assert collect_ordered_values(decoded_df, "decoded_bytes")[1] == "📚".encode()[:-1]


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(documents(spark, []), resolve_tokenizer_path("word_bpe_49k.json"))


def test_reports_match_reference_tokenizers(spark, small_dir):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected_counts, expected_round_trips = [], []
    for doc_id, text in collect_sorted_rows(
        reports.read_documents(spark, small_dir), "doc_id", "text"
    ):
        n_tokens = len(reference_tokenizer().encode(text))
        ids = by_ranks().encode_ordinary(text)
        expected_counts.append((doc_id, len(text.encode()), n_tokens, n_tokens > 512))
        expected_round_trips.append(
            (
                doc_id,
                len(ids),
                sha256_hex(",".join(map(str, ids))),
                sha256_hex(text),
                len(text),
            )
        )
    assert (
        collect_sorted_rows(reports.document_token_counts(spark, small_dir))
        == expected_counts
    )
    assert (
        collect_sorted_rows(reports.token_round_trip(spark, small_dir))
        == expected_round_trips
    )
