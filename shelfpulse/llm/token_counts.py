"""Count byte-level BPE tokens without materializing token ids."""

import json
import re
from collections.abc import Mapping
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from shelfpulse.llm.batches import Ragged, sliced_udf, sanitize_text
from shelfpulse.llm.tokenizer import (
    TOKENIZING_SLICE_SIZE,
    SegmentCache,
    bytes_to_unicode,
    read_definition,
    split_segments,
)


def count_tokens(
    docs: DataFrame, tokenizer_path: str, text_column: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, the token count of the full text without added BOS or EOS tokens.

    A special token in the text counts as one token. Null and empty texts have zero tokens, and texts are
    never truncated. Rows are counted independently, without a shuffle: duplicates are preserved, empty
    input gives empty output, and other columns pass through. An existing ``n_tokens`` column is overwritten.
    """
    count_udf = sliced_udf(
        docs.sparkSession,
        TokenCounter(tokenizer_path).count,
        "long",
        TOKENIZING_SLICE_SIZE,
    )
    return docs.withColumn("n_tokens", count_udf(sanitize_text(text_column)))


def count_merges(word: str, ranks: Mapping[tuple[str, str], int]) -> int:
    """Count the BPE merges in ``word``, merging the lowest-ranked adjacent pair first (leftmost on ties).

    Symbols are stored in a linked list and candidate pairs in a heap, so a word of n symbols takes
    O(n log n) time. A heap entry is stale if the pair at its position no longer has the same rank.
    """
    symbols: list[str | None] = [None, *word, None]
    prev_index = list(range(-1, len(word) + 1))
    next_index = list(range(1, len(word) + 3))
    heap = [
        (rank, left)
        for left, rank in enumerate(map(ranks.get, pairwise(word)), 1)
        if rank is not None
    ]
    heapify(heap)
    merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_index[left]
        if ranks.get((symbols[left], symbols[right])) != rank:
            continue
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = None
        successor = next_index[left] = next_index[right]
        prev_index[successor] = left
        merges += 1
        if (rank := ranks.get((symbols[prev_index[left]], merged))) is not None:
            heappush(heap, (rank, prev_index[left]))
        if (rank := ranks.get((merged, symbols[successor]))) is not None:
            heappush(heap, (rank, left))
    return merges


class TokenCounter:
    """Counts tokens using a tokenizer's merge ranks and special tokens, without storing token ids."""

    def __init__(self, path: str):
        definition = json.loads(read_definition(path))
        model = definition["model"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._ranks = {tuple(pair): rank for rank, pair in enumerate(pairs)}
        self._whole_words = frozenset(
            model["vocab"] if model.get("ignore_merges") else ()
        )
        special_tokens = sorted(
            (token["content"] for token in definition["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        self._splitter = ByteLevel(add_prefix_space=False)
        self._characters = bytes_to_unicode()
        self._memory = SegmentCache()

    def count(self, texts: pa.Array) -> pa.Array:
        segments, indices = split_segments(texts)
        counts = np.array(
            self._memory.results(
                segments, lambda uncached: map(self._count_stretch, uncached)
            ),
            np.int64,
        )
        return pa.array(Ragged(counts[indices.values], indices.offsets).sums(np.int64))

    def _count_stretch(self, segment: str) -> int:
        parts = self._special.split(segment)
        count = len(parts) - 1
        for part in parts:
            for word in self._words(part):
                count += (
                    1
                    if word in self._whole_words
                    else len(word) - count_merges(word, self._ranks)
                )
        return count

    def _words(self, part: str) -> list[str]:
        """Pre-tokenize ``part`` into words with one character per byte. Most parts take the single-word fast path."""
        if part.removeprefix(" ").isalpha():
            return [part.encode().decode("latin-1").translate(self._characters)]
        return [word for word, _ in self._splitter.pre_tokenize_str(part)]
