"""Word and character n-gram feature hashing for a slice of texts, deterministic across machines."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from shelfpulse.llm.batches import Ragged, lengths_to_offsets

# Odd multipliers near 2^64 and 2^32 divided by the golden ratio, as in Fibonacci hashing.
GOLDEN_64 = np.uint64(0x9E3779B97F4A7C15)
GOLDEN_32 = np.uint32(0x9E3779B1)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values bijectively using the SplitMix64 finalizer."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def generate_seeds(count: int) -> np.ndarray:
    """Return the first ``count`` values of a fixed pseudo-random sequence."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_64)


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def split_words(texts: pa.Array) -> tuple[pa.StringArray, Ragged]:
    """Split texts on ASCII whitespace, returning the vocabulary and each text's indices into it."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    # Drop the empty strings produced by leading or trailing whitespace.
    non_empty_indices = np.flatnonzero(pc.binary_length(words).to_numpy())
    encoded = words.take(non_empty_indices).dictionary_encode()
    offsets = np.searchsorted(
        non_empty_indices, lengths_to_offsets(word_lists.value_lengths().to_numpy())
    )
    return encoded.dictionary, Ragged(encoded.indices.to_numpy(), offsets)


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def character_ngrams(texts: pa.Array, orders: Sequence[int], hash_bits: int) -> Ragged:
    """Hash each text's character n-grams of the given ``orders`` into ``2 ** hash_bits`` buckets.

    Each text is lowercased and padded with spaces. One n-gram of each order starts at the leading
    space and at each character of the text.
    """
    max_order = max(orders)
    lowercased = pc.utf8_lower(texts).to_pylist()
    starts_per_text = np.array([len(text) + 1 for text in lowercased])
    char_codes = code_points(
        "".join(f" {text}{' ' * max_order}" for text in lowercased)
    )
    char_codes = np.maximum(char_codes, np.uint32(ord(" ")))
    run_lengths = np.column_stack(
        [starts_per_text, np.full(len(lowercased), max_order)]
    ).ravel()
    is_start = np.repeat(np.tile([True, False], len(lowercased)), run_lengths)[
        :-max_order
    ]

    buckets = np.empty((starts_per_text.sum(), len(orders)), np.int32)
    hashes = np.zeros(len(is_start), np.uint32)
    for order in range(1, max_order + 1):
        hashes ^= hashes >> np.uint32(15)
        hashes += char_codes[order - 1 : order - 1 + len(hashes)]
        hashes *= GOLDEN_32
        if order in orders:
            buckets[:, orders.index(order)] = hashes[is_start] >> np.uint32(
                32 - hash_bits
            )
    return Ragged(buckets.ravel(), lengths_to_offsets(starts_per_text * len(orders)))
