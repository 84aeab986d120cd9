"""Toxicity classifier: logistic regression on character n-grams scaled by naive Bayes log-count ratios.

Follows Wang and Manning (2012). Each feature measures an n-gram's presence in short texts and its
density in long ones, so length alone does not raise the toxicity score.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfpulse.llm.batches import (
    Ragged,
    sliced_udf,
    iter_slices,
    make_struct_array,
    sanitize_text,
)
from shelfpulse.llm.features import character_ngrams
from shelfpulse.llm.training import collect_features, labelled_sample
from shelfpulse.shipping import ship_package

NGRAM_LENGTHS = (4, 5, 6, 7)
BUCKET_BITS = 24
SAMPLE_SIZE = 8000
FEATURE_COUNT = 4096
# To become a feature, an n-gram must be at least this many times as frequent in toxic as in non-toxic texts.
MIN_RATIO = 2.0
SMOOTHING = 4.0
# A feature saturates at one occurrence of its n-gram, plus one more per this many characters.
CHARACTERS_PER_OCCURRENCE = 1000
L1_PENALTY = 1.0
L2_PENALTY = 1.0
SWEEPS = 60
MAX_STEP_SIZE = 0.05
TOXICITY_THRESHOLD = 0.5


@dataclass(frozen=True)
class NgramFeatures:
    """The n-gram hash buckets selected as features, and their log-count ratios."""

    buckets: np.ndarray
    ratios: np.ndarray

    @cached_property
    def _numbers(self) -> np.ndarray:
        bucket_to_feature = np.full(2**BUCKET_BITS, -1, np.int16)
        bucket_to_feature[self.buckets] = np.arange(len(self.buckets))
        return bucket_to_feature

    def entries(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sparse feature matrix in COO format (row, feature, scaled value), sorted by row."""
        ngrams = character_ngrams(texts, NGRAM_LENGTHS, BUCKET_BITS)
        feature_indices = self._numbers.take(ngrams.values)
        matches = Ragged(feature_indices, ngrams.offsets).where(feature_indices >= 0)
        flat_indices, counts = np.unique(
            matches.owners() * FEATURE_COUNT + matches.values, return_counts=True
        )
        rows, features = np.divmod(flat_indices, FEATURE_COUNT)
        saturation_counts = (
            1 + ngrams.lengths[rows] / len(NGRAM_LENGTHS) / CHARACTERS_PER_OCCURRENCE
        )
        return (
            rows,
            features,
            self.ratios[features] * np.minimum(counts / saturation_counts, 1),
        )

    def sparse_rows(self, texts: pa.Array) -> pa.Array:
        rows, features, values = self.entries(texts)
        offsets = pa.array(np.searchsorted(rows, np.arange(len(texts) + 1)), pa.int32())
        entries = make_struct_array(
            feature=features.astype(np.int16), value=values.astype(np.float32)
        )
        return pa.ListArray.from_arrays(offsets, entries)


@dataclass(frozen=True)
class ToxicityModel:
    features: NgramFeatures
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> pa.Array:
        rows, features, values = self.features.entries(texts)
        return pa.array(
            _sigmoid(
                self.bias
                + np.bincount(rows, self.weights[features] * values, len(texts))
            )
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "toxic",
    sample_size: int = SAMPLE_SIZE,
    text_column: str = "text",
) -> ToxicityModel:
    """Fit a toxicity model on at most ``sample_size`` of the ``docs``, joined to 0/1 ``labels`` on ``doc_id``.

    Nulls and other label values are ignored, and class weights are balanced. If the sample is empty
    or has no toxic examples, the model classifies every text as non-toxic.
    """
    valid_labels = labels.where(F.col(label_column).isin(0, 1))
    sample = labelled_sample(docs, valid_labels, label_column, sample_size, text_column)
    ratios = _log_count_ratios(sample).toArrow()
    features = NgramFeatures(ratios["bucket"].to_numpy(), ratios["ratio"].to_numpy())
    examples = collect_features(
        sample, features.sparse_rows, "array<struct<feature: smallint, value: float>>"
    )
    weights, bias = _fit_logistic(
        examples["features"].combine_chunks(), examples["label"].to_numpy()
    )
    return ToxicityModel(features, weights, bias)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add a ``toxicity`` column with the probability that the text as a whole is toxic.

    Null and empty texts score the same as a text with no features, and identical texts get identical
    scores. Rows are scored independently, without a shuffle: duplicates are kept, empty input gives
    empty output, and other columns pass through. An existing ``toxicity`` column is overwritten.
    """
    return docs.withColumn(
        "toxicity",
        sliced_udf(docs.sparkSession, model.scores, "double")(
            sanitize_text(text_column)
        ),
    )


def _log_count_ratios(sample: DataFrame) -> DataFrame:
    """Select the ``FEATURE_COUNT`` buckets most indicative of toxicity, each with its log-count ``ratio``."""
    ship_package(sample.sparkSession)
    class_sizes = {0: 0, 1: 0} | dict(sample.groupBy("label").count().collect())

    def doc_frequency(label: int) -> Column:
        # Smoothing in proportion to class size gives an unseen n-gram a log-count ratio near 0.
        smoothing = (
            SMOOTHING * (class_sizes[label] + 1) / (class_sizes[0] + class_sizes[1] + 2)
        )
        return (
            F.sum(F.when(F.col("label") == label, F.col("texts")).otherwise(0))
            + smoothing
        ) / (class_sizes[label] + 1)

    log_ratio = F.log(doc_frequency(1) / doc_frequency(0))
    return (
        sample.mapInArrow(_count_ngrams, "bucket int, label int, texts long")
        .groupBy("bucket")
        .agg(log_ratio.alias("ratio"), (doc_frequency(1) * log_ratio).alias("evidence"))
        .where(F.col("ratio") >= np.log(MIN_RATIO))
        .orderBy(F.desc("evidence"), "bucket")
        .limit(FEATURE_COUNT)
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the texts that contain each n-gram bucket, per batch and label."""
    for batch in batches:
        for label in (0, 1):
            texts = batch["text"].filter(batch["label"].to_numpy() == label)
            ngrams = [
                character_ngrams(chunk, NGRAM_LENGTHS, BUCKET_BITS).distinct().values
                for chunk in iter_slices(texts)
            ]
            if ngrams:
                buckets, counts = np.unique(np.concatenate(ngrams), return_counts=True)
                yield pa.record_batch(
                    {
                        "bucket": buckets,
                        "label": np.full_like(buckets, label),
                        "texts": counts,
                    }
                )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _fit_logistic(
    sparse_rows: pa.ListArray, labels: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and a bias by elastic-net coordinate descent.

    Negative weights would let benign words offset an insult. A featureless example with label 0 is
    appended as the last row so that such texts default to non-toxic; its logit is the bias.
    """
    features, values = (column.to_numpy() for column in sparse_rows.flatten().flatten())
    order = np.argsort(features, kind="stable")
    rows = sparse_rows.value_parent_indices().to_numpy()[order]
    features = features[order]
    values = values[order]
    feature_offsets = np.searchsorted(features, np.arange(FEATURE_COUNT + 1))
    labels = np.append(labels, 0)
    sample_weights = np.where(
        labels == 1, np.sum(labels == 0) / max(labels.sum(), 1), 1.0
    )
    weights, logits = np.zeros(FEATURE_COUNT), np.zeros(len(labels))

    def loss_derivatives(indices: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
        probs = _sigmoid(logits[indices])
        return sample_weights[indices] * (probs - labels[indices]), sample_weights[
            indices
        ] * probs * (1 - probs)

    for _ in range(SWEEPS):
        grad, hess = loss_derivatives(slice(None))
        logits -= grad.sum() / (hess.sum() + L2_PENALTY)
        weight_grads = np.bincount(
            features, loss_derivatives(rows)[0] * values, FEATURE_COUNT
        )
        for feature in np.flatnonzero((weights > 0) | (weight_grads < -L1_PENALTY)):
            entries = slice(feature_offsets[feature], feature_offsets[feature + 1])
            grad, hess = loss_derivatives(rows[entries])
            penalized_grad = (
                grad @ values[entries] + L1_PENALTY + L2_PENALTY * weights[feature]
            )
            newton_step = -penalized_grad / (hess @ values[entries] ** 2 + L2_PENALTY)
            step = max(
                min(newton_step, MAX_STEP_SIZE), -MAX_STEP_SIZE, -weights[feature]
            )
            weights[feature] += step
            logits[rows[entries]] += step * values[entries]
    return weights, float(logits[-1])
