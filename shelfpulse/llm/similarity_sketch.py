"""Word shingling, fast similarity sketches, and approximate and exact Jaccard similarity checks."""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from shelfpulse.llm.batches import Ragged, matrix_to_binary_array, make_struct_array
from shelfpulse.llm.features import hash_strings, mix64, generate_seeds, split_words

SKETCH_SIZE = 252
# Probability of missing a pair exactly at the threshold. Applies separately to LSH banding and sketch comparison.
FALSE_NEGATIVE_RATE = 1e-5
_HASH_BATCH_SIZE = 2**15
_EMPTY = np.iinfo(np.uint64).max

PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]


def shingle_sets(texts: pa.Array, shingle_size: int) -> Ragged:
    """Return the sorted, distinct 64-bit hashes of each text's ``shingle_size``-word shingles.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with too few words forms one shingle.
    """
    words, indices = split_words(pc.ascii_lower(texts))
    hashes = hash_strings(words)[indices.values]
    remaining_words = np.repeat(indices.offsets[1:], indices.lengths) - np.arange(
        len(hashes)
    )
    shingles = hashes
    for step in range(1, shingle_size):
        shingles = np.where(
            remaining_words > step, mix64(shingles) + np.roll(hashes, -step), shingles
        )
    is_start = remaining_words >= np.repeat(
        np.minimum(indices.lengths, shingle_size), indices.lengths
    )
    return Ragged(shingles, indices.offsets).where(is_start).distinct()


def fast_similarity_sketch(sets: Ragged, size: int = SKETCH_SIZE) -> np.ndarray:
    """Compute a sketch of ``size`` bins for each set (Dahlgaard, Knudsen and Thorup, 2017).

    Each round hashes every element to a bin and a value, and each bin keeps the minimum value from its
    earliest round. The last ``size`` rounds each target a single bin, so every bin gets filled. Hashing
    stops for a set once it has no empty bins, typically after one round for large sets. Two sketches
    match in a bin with probability equal to the sets' Jaccard similarity, and the fraction of matching
    bins satisfies the same Chernoff bounds as independent MinHashes.
    """
    sketches = np.full((sets.row_count, size), _EMPTY)
    elements, row_indices = sets.values, sets.owners()
    remaining_rounds = np.arange(2 * size, dtype=np.uint64)[:, None]
    salts = generate_seeds(2 * size)
    while len(elements):
        rounds, remaining_rounds = np.split(
            remaining_rounds, [max(1, _HASH_BATCH_SIZE // len(elements))]
        )
        hashes = mix64(elements ^ salts[rounds])
        bins = np.where(rounds < size, (hashes >> 32) * size >> 32, rounds % size).view(
            np.int64
        )
        np.minimum.at(
            sketches.ravel(),
            (row_indices * size + bins).ravel(),
            (rounds << 32 | hashes & 0xFFFFFFFF).ravel(),
        )
        has_empty_bin = (sketches.max(axis=1) == _EMPTY)[row_indices]
        elements = elements[has_empty_bin]
        row_indices = row_indices[has_empty_bin]
    return sketches


@dataclass(frozen=True)
class JaccardCriterion:
    """Matches texts whose ``shingle_words``-word shingle sets have a Jaccard similarity of at least ``threshold``."""

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0.1 <= self.threshold <= 1:
            raise ValueError(
                "A shingle needs a word, and the threshold must be from 0.1 to 1"
            )

    @property
    def fraction(self) -> Fraction:
        """The threshold in whole numbers, so that a pair right at it is not lost to rounding."""
        return Fraction(self.threshold).limit_denominator()

    @property
    def band_length(self) -> int:
        """The largest LSH band length that meets ``FALSE_NEGATIVE_RATE`` for a pair at the threshold."""
        lengths = range(1, SKETCH_SIZE + 1)
        return max(
            n
            for n in lengths
            if (1 - self.threshold**n) ** (SKETCH_SIZE // n) <= FALSE_NEGATIVE_RATE
        )

    @property
    def least_agreement(self) -> int:
        """The minimum number of matching bins, chosen to meet ``FALSE_NEGATIVE_RATE`` for a pair at the threshold."""
        p, size = self.threshold, SKETCH_SIZE
        binomial_pmf = (
            comb(size, n) * p**n * (1 - p) ** (size - n) for n in range(size + 1)
        )
        return sum(cdf <= FALSE_NEGATIVE_RATE for cdf in accumulate(binomial_pmf))

    def shingles(self, texts: pa.Array) -> pa.Array:
        """Return each text's shingle set as a list of signed 64-bit hashes."""
        hashes, offsets = shingle_sets(texts, self.shingle_words)
        return Ragged(hashes.view(np.int64), offsets).to_lists()

    def summarize(self, texts: pa.Array) -> pa.Array:
        """Return each shingle set's size, 128-bit digest and sketch (one byte per bin)."""
        sets = shingle_sets(texts, self.shingle_words)
        return make_struct_array(
            n_shingles=sets.lengths,
            digest=pa.array(
                [xxhash.xxh3_128_digest(row.tobytes()) for row in sets.rows()]
            ),
            sketch=matrix_to_binary_array(
                mix64(fast_similarity_sketch(sets)).astype(np.uint8)
            ),
        )

    def sketch_test(self, sketches: pa.Array, _cells: np.ndarray) -> PairPredicate:
        """Return a predicate that checks whether row pairs share enough sketch bins to be candidate matches."""
        matrix = Ragged.from_bytes(sketches).values.reshape(-1, SKETCH_SIZE)
        min_matches = self.least_agreement
        return (
            lambda pivots, candidates: np.count_nonzero(
                matrix[pivots] == matrix[candidates], axis=1
            )
            >= min_matches
        )

    def exact_test(self, texts: pa.Array, cells: np.ndarray) -> PairPredicate:
        """Return an exact Jaccard predicate for row pairs. Each call must use at most one pivot row per cell."""
        sets = shingle_sets(texts, self.shingle_words)
        threshold = self.fraction
        # Salt the shingle hashes by cell before dictionary encoding, so one mask can cover all pivots.
        encoded = pa.array(
            sets.values + np.repeat(cells.astype(np.uint64), sets.lengths)
        ).dictionary_encode()
        shingle_ids = Ragged(encoded.indices.to_numpy(), sets.offsets).to_lists()
        sizes = sets.lengths

        def meets_threshold(pivots: np.ndarray, candidates: np.ndarray) -> np.ndarray:
            is_in_pivot = np.zeros(len(encoded.dictionary), bool)
            is_in_pivot[shingle_ids.take(np.unique(pivots)).flatten().to_numpy()] = True
            shingles, offsets = Ragged.from_lists(shingle_ids.take(candidates))
            overlap = Ragged(is_in_pivot.take(shingles), offsets).sums(np.int64)
            return (
                overlap * threshold.denominator
                >= (sizes[pivots] + sizes[candidates] - overlap) * threshold.numerator
            )

        return meets_threshold
