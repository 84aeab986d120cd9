"""Order MinHash (Marçais et al., 2019): fingerprints whose similarity decreases with edit distance.

Standard MinHash treats a text as a set, so it ignores repeated and reordered passages. Order MinHash tags
each k-mer with its occurrence index and keeps the k-mers selected by each hash function in text order.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfpulse.llm.batches import Ragged, sliced_udf, sanitize_text
from shelfpulse.llm.features import GOLDEN_64, code_points, mix64, generate_seeds

# First value past the Unicode range, used as a sentinel to pad both ends of a text.
_BOUNDARY_CODE_POINT = 0x110000
_HASH_BATCH_SIZE = 2**17


@dataclass(frozen=True)
class OrderMinHash:
    """Scheme where each of ``size`` hash functions selects ``tuple_length`` k-mers of ``kmer_length`` code points."""

    size: int = 64
    tuple_length: int = 2
    kmer_length: int = 6

    def __post_init__(self) -> None:
        if min(self.size, self.tuple_length) < 1 or self.kmer_length < 2:
            raise ValueError(
                "Size and tuple length must be at least 1, and the k-mer length at least 2"
            )

    def signatures(self, texts: pa.Array) -> pa.Array:
        multipliers = (generate_seeds(self.size).astype(np.uint32) | np.uint32(1))[
            :, None
        ]
        kmer_tuples = np.empty((len(texts), self.size, self.tuple_length), np.uint64)
        for row, text in enumerate(texts.to_pylist()):
            kmers = self._kmers(text)
            kmer_tuples[row] = kmers[
                self._smallest(_hash_kmer_occurrences(kmers), multipliers)
            ]
        hashes = np.zeros((len(texts), self.size), np.uint64)
        for position in range(self.tuple_length):
            hashes = mix64(hashes + kmer_tuples[:, :, position])
        return Ragged(
            hashes.astype(np.int32).ravel(), np.arange(len(texts) + 1) * self.size
        ).to_lists()

    def _kmers(self, text: str) -> np.ndarray:
        """Return the hashes of all k-mers, in text order."""
        padding = self.kmer_length - 1
        char_codes = np.full(len(text) + 2 * padding, _BOUNDARY_CODE_POINT, np.uint64)
        char_codes[padding:-padding] = code_points(text)
        hashes = np.zeros(len(text) + padding, np.uint64)
        for offset in range(self.kmer_length):
            hashes += char_codes[offset : offset + len(hashes)]
            hashes *= GOLDEN_64
        return hashes

    def _smallest(
        self, occurrence_hashes: np.ndarray, multipliers: np.ndarray
    ) -> np.ndarray:
        """Return the positions of the ``tuple_length`` lowest-hashing k-mers per hash function, in text order."""
        positions = np.empty((self.size, self.tuple_length), np.int64)
        batch_size = max(1, _HASH_BATCH_SIZE // len(occurrence_hashes))
        for start in range(0, self.size, batch_size):
            hashes = multipliers[start : start + batch_size] * occurrence_hashes
            func_indices = np.arange(len(hashes))
            for rank in range(self.tuple_length):
                positions[start : start + batch_size, rank] = min_positions = (
                    hashes.argmin(axis=1)
                )
                hashes[func_indices, min_positions] = 2**32 - 1
        positions.sort(axis=1)
        return positions


def _hash_kmer_occurrences(kmers: np.ndarray) -> np.ndarray:
    """Return a 32-bit hash of each k-mer combined with its zero-based occurrence index."""
    positions = np.arange(len(kmers), dtype=np.uint64)
    position_bits = np.uint64(len(kmers).bit_length())
    # Sorting k-mer and position packed into one integer is several times faster than a stable argsort.
    packed = np.sort(kmers >> position_bits << position_bits | positions)
    order = (packed & (np.uint64(1) << position_bits) - np.uint64(1)).view(np.int64)
    sorted_kmers = kmers[order]
    run_starts = positions.copy()
    run_starts[1:] *= sorted_kmers[1:] != sorted_kmers[:-1]
    occurrence_hashes = np.empty(len(kmers), np.uint32)
    occurrence_hashes[order] = mix64(
        sorted_kmers + positions - np.maximum.accumulate(run_starts)
    ).astype(np.uint32)
    return occurrence_hashes


def fingerprint(
    docs: DataFrame,
    scheme: OrderMinHash = OrderMinHash(),
    text_column: str = "text",
    output: str = "fingerprint",
) -> DataFrame:
    """Add an ``output`` column with the signature of each full text, an array of ``scheme.size`` integers.

    Identical texts have identical signatures. Null is treated as an empty string; empty texts and texts shorter
    than a k-mer get their own signatures. Rows are hashed independently, without a shuffle: duplicates are
    preserved and empty input yields empty output. Other columns pass through unless they are named ``output``.
    """
    signature_udf = sliced_udf(docs.sparkSession, scheme.signatures, "array<int>")
    return docs.withColumn(output, signature_udf(sanitize_text(text_column)))


def signature_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of positions (0 to 1) at which two signatures match, or null if either is null."""
    return F.array_size(
        F.array_remove(F.zip_with(left, right, lambda a, b: a == b), False)
    ) / F.array_size(left)
