"""Tests for how text edits affect Order MinHash signatures and their similarity."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from shelfpulse.llm.fingerprints import OrderMinHash, signature_similarity
from shelfpulse.storage.parquet import create_local_df
from tests.llm.support import EDGE_CASE_TEXTS, collect_ordered_values, random_text

LARGE_MINHASH = OrderMinHash(size=4000, kmer_length=3)


def signature_match_rate(left_text, right_text, minhash=LARGE_MINHASH):
    return np.mean(
        np.equal(*minhash.signatures(pa.array([left_text, right_text])).to_pylist())
    )


def expected_match_probability(left_text, right_text):
    """Return the fraction of all pairs of occurrence-indexed 3-mers that appear in both texts in the same order."""
    positions = []
    for text in (f"^^{left_text}^^", f"^^{right_text}^^"):
        kmer_counts = Counter()
        positions.append({})
        for pos in range(len(text) - 2):
            kmer_counts[kmer := text[pos : pos + 3]] += 1
            positions[-1][kmer, kmer_counts[kmer]] = pos
    left, right = positions
    concordant_pairs = sum(
        (left[a] < left[b]) == (right[a] < right[b])
        for a, b in combinations(left.keys() & right, 2)
    )
    union_size = len(left | right)
    return concordant_pairs / (union_size * (union_size - 1) / 2)


@pytest.mark.parametrize(
    "change",
    [
        lambda text: text[150:] + text[:150],
        lambda text: text * 2,
        lambda text: text[:200],
        str.upper,
    ],
    ids=["halves swapped", "repeated", "shortened", "unrelated"],
)
def test_match_rate_approximates_theoretical_probability(change):
    text = "".join(random.Random(6).choices("abcdefghijklmnopqrstuvwxyz", k=300))
    assert signature_match_rate(text, change(text)) == pytest.approx(
        expected_match_probability(text, change(text)), abs=0.04
    )


def test_match_rate_decreases_with_edit_distance():
    rng = random.Random(7)
    text = random_text(rng, 400)
    match_rates = []
    for num_edits in (0, 5, 50, 200, 1000):
        positions = set(rng.sample(range(len(text)), num_edits))
        match_rates.append(
            signature_match_rate(
                text,
                "".join("#" if i in positions else char for i, char in enumerate(text)),
            )
        )
    assert match_rates[0] == 1 and match_rates == sorted(set(match_rates), reverse=True)


def test_edge_case_texts_have_distinct_signatures():
    texts = [
        *EDGE_CASE_TEXTS[1:],
        "b",
        "ab",
        "ba",
        EDGE_CASE_TEXTS[-1] + "and then something else entirely. " * 5000,
    ]
    assert len(
        set(map(tuple, OrderMinHash().signatures(pa.array(texts)).to_pylist()))
    ) == len(texts)


def test_similarity_is_fraction_of_matching_positions(spark):
    rows = [(0, [1, 2, 3, 4], [1, 3, 2, 4]), (1, [1], [1]), (2, [1], None)]
    pairs_df = create_local_df(
        spark, rows, "doc_id int, one array<int>, other array<int>"
    )
    assert collect_ordered_values(
        pairs_df.withColumn("near", signature_similarity("one", "other")), "near"
    ) == [0.5, 1.0, None]
