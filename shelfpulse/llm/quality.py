"""Document quality scoring with weighted k-nearest neighbours in a latent semantic analysis (LSA) space.

Features are words and word-shape bigrams, since low quality shows in formatting as much as in vocabulary:
all caps, symbols, navigation menus and repeated words. The TF-IDF vectors are projected onto the top
singular vectors of the labelled documents.
"""

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfpulse.llm.batches import (
    Ragged,
    matrix_to_binary_array,
    lengths_to_offsets,
    sliced_udf,
    sanitize_text,
)
from shelfpulse.llm.features import code_points, hash_strings, mix64, split_words
from shelfpulse.llm.training import collect_features, labelled_sample

WORD_TERMS = 1024
SHAPE_TERMS = 1024
TERMS = WORD_TERMS + SHAPE_TERMS
SAMPLE_SIZE = 4000
DIMENSIONS = 48
NEIGHBOURS = 15
# Weight neighbours by cosine similarity raised to this power, so a few close ones outweigh many distant ones.
SIMILARITY_POWER = 8
QUALITY_THRESHOLD = 0.7
DOCUMENTS_PER_BLOCK = 256
# Vectors are rounded to multiples of 1 / _QUANTIZATION_SCALE. This makes dot products exact in any
# summation order, so a document's score does not depend on the other documents in its block.
_QUANTIZATION_SCALE = 2**20


@dataclass(frozen=True)
class QualityModel:
    """k-NN model over labelled ``vectors``. ``projection`` maps term frequencies into their latent space."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    def scores(self, texts: pa.Array) -> pa.Array:
        vectors = _project_to_latent(_term_frequencies(texts), self.projection)
        blocks = np.split(
            vectors, range(DOCUMENTS_PER_BLOCK, len(vectors), DOCUMENTS_PER_BLOCK)
        )
        return pa.array(np.concatenate([self.vote(block) for block in blocks]))

    def vote(self, block: np.ndarray) -> np.ndarray:
        """Return the weighted k-NN score for each unit vector in ``block``."""
        if not len(self.labels):
            return np.zeros(len(block))
        similarities = block @ self.vectors.T
        kth_index = max(len(self.labels) - self.neighbours, 0)
        kth_similarity = np.partition(similarities, kth_index, axis=1)[:, [kth_index]]
        rows, columns = np.nonzero(
            similarities >= np.maximum(kth_similarity, 1 / _QUANTIZATION_SCALE)
        )
        weights = similarities[rows, columns] ** SIMILARITY_POWER
        positive_weight, total_weight = (
            np.bincount(rows, votes, len(similarities))
            for votes in (weights * self.labels[columns], weights)
        )
        return np.divide(
            positive_weight,
            total_weight,
            out=np.zeros(len(similarities)),
            where=total_weight > 0,
        )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    sample_size: int = SAMPLE_SIZE,
    neighbours: int = NEIGHBOURS,
    text_column: str = "text",
) -> QualityModel:
    """Fit a quality model on up to ``sample_size`` documents, joined to their 0/1 ``labels`` on ``doc_id``.

    Null and other labels are ignored. The model is broadcast and holds at most
    ``(sample_size + TERMS) * DIMENSIONS`` values, regardless of corpus size.
    """
    valid_labels = labels.where(F.col(label_column).isin(0, 1))
    sample = labelled_sample(docs, valid_labels, label_column, sample_size, text_column)
    return _fit(collect_features(sample, _packed_frequencies, "binary"), neighbours)


def score_quality(
    docs: DataFrame, model: QualityModel, text_column: str = "text"
) -> DataFrame:
    """Add ``quality_score``, the weighted fraction (0 to 1) of nearest neighbours with a positive label.

    Each full text is compared with every labelled vector, and ties with the k-th neighbour are included.
    Null texts, empty texts and texts with no similar neighbour score 0. Rows are scored independently,
    without a shuffle: duplicates are preserved, empty input gives empty output, and other columns pass
    through. An existing ``quality_score`` column is overwritten.
    """
    score_udf = sliced_udf(docs.sparkSession, model.scores, "double")
    return docs.withColumn("quality_score", score_udf(sanitize_text(text_column)))


def _fit(examples: pa.Table, neighbours: int) -> QualityModel:
    frequencies = (
        Ragged.from_bytes(examples["features"].combine_chunks())
        .values.view(np.float32)
        .reshape(-1, TERMS)
    )
    doc_frequencies = np.count_nonzero(frequencies, axis=0)
    idf = (1 + np.log((1 + len(frequencies)) / (1 + doc_frequencies))).astype(
        np.float32
    )
    projection = _quantize(
        idf[:, None] * _top_singular_vectors(_normalize_rows(frequencies * idf))
    )
    blocks = np.split(
        frequencies, range(DOCUMENTS_PER_BLOCK, len(frequencies), DOCUMENTS_PER_BLOCK)
    )
    vectors = np.concatenate(
        [_project_to_latent(block, projection) for block in blocks]
    )
    return QualityModel(projection, vectors, examples["label"].to_numpy(), neighbours)


def _top_singular_vectors(matrix: np.ndarray) -> np.ndarray:
    """Return the top right singular vectors as columns, using randomized subspace iteration (Halko et al., 2011)."""
    basis = np.random.default_rng(0).standard_normal(
        (TERMS, 2 * DIMENSIONS), np.float32
    )
    for _ in range(4):
        basis = np.linalg.qr(matrix.T @ (matrix @ basis)).Q
    _, singular_values, right_vectors = np.linalg.svd(
        matrix @ basis, full_matrices=False
    )
    return basis @ right_vectors[singular_values > 1e-4][:DIMENSIONS].T


def _project_to_latent(frequencies: np.ndarray, projection: np.ndarray) -> np.ndarray:
    return _quantize(_normalize_rows(_quantize(frequencies) @ projection))


def _quantize(values: np.ndarray) -> np.ndarray:
    return np.rint(values * np.float64(_QUANTIZATION_SCALE)) / _QUANTIZATION_SCALE


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return (
        matrix
        / np.maximum(np.sqrt(np.einsum("ij,ij->i", matrix, matrix)), 1e-12)[:, None]
    )


def _packed_frequencies(texts: pa.Array) -> pa.Array:
    return matrix_to_binary_array(_term_frequencies(texts))


def _term_frequencies(texts: pa.Array) -> np.ndarray:
    """Return ``sqrt(term count / word count)`` for each text and hashed term."""
    words, indices = split_words(texts)
    word_terms = (hash_strings(pc.utf8_lower(words)) % WORD_TERMS).astype(np.intp)[
        indices.values
    ]

    shapes = _hash_word_shapes(words)[indices.values]
    next_shapes = np.roll(shapes, -1)
    is_repeated = indices.values == np.roll(indices.values, -1)
    last_word_indices = indices.offsets[1:][indices.lengths > 0] - 1
    next_shapes[last_word_indices], is_repeated[last_word_indices] = 0, False
    shape_terms = np.where(
        is_repeated, 0, 1 + mix64(shapes + 3 * next_shapes) % (SHAPE_TERMS - 1)
    ).astype(np.intp)

    row_offsets = indices.owners() * TERMS
    counts = np.bincount(
        np.concatenate(
            [row_offsets + word_terms, row_offsets + WORD_TERMS + shape_terms]
        ),
        minlength=len(texts) * TERMS,
    )
    return np.sqrt(
        counts.reshape(-1, TERMS) / np.maximum(indices.lengths, 1)[:, None],
        dtype=np.float32,
    )


def _hash_word_shapes(words: pa.Array) -> np.ndarray:
    """Hash the character classes of each word's first and last characters."""
    points = code_points(Ragged.from_bytes(words).values.tobytes().decode())
    offsets = lengths_to_offsets(pc.utf8_length(words).to_numpy())
    first, last = (
        _character_classes().take(points[positions], mode="clip")
        for positions in (offsets[:-1], offsets[1:] - 1)
    )
    return mix64(first << np.uint64(8) | last)


@cache
def _character_classes() -> np.ndarray:
    """Map code points to classes: uppercase, other letter, digit, one per ASCII symbol, or other symbol."""

    def classify_char(character: str) -> str:
        if character.isalnum():
            return "A" if character.isupper() else "a" if character.isalpha() else "0"
        return character if character.isascii() else "\N{CURRENCY SIGN}"

    return np.array(
        [ord(classify_char(chr(point))) for point in range(2**16)], np.uint64
    )
