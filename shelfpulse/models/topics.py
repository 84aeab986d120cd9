"""Topic modelling of reviews by latent Dirichlet allocation (LDA), fitted with stepwise EM (Foulds et al., 2013).

Training uses every term and review. Terms are hashed to a fixed number of buckets to bound the model size.
Reviews are partitioned into folds; each step trains on one fold, and each pass covers all folds.
"""

from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfpulse.functions import text
from shelfpulse.functions.payloads import MISSING_TEXT
from shelfpulse.functions.times import TREND_WINDOWS
from shelfpulse.operators.trends import sent_minute
from shelfpulse.shipping import ship_package
from shelfpulse.storage.scratch import materialize

NUM_BUCKETS = 2**18
NUM_FOLDS = 4
NUM_PASSES = 4
NUM_REFINEMENTS = 4
WORDS_PER_TOPIC_NAME = 8
SEED = 7
TOPIC_PRIOR = 0.1
WORD_PRIOR = 0.1
# Topics start nearly identical, so the data rather than the random initialization determines how they diverge.
INITIAL_CONCENTRATION = 200
# Terms above this document frequency are treated as boilerplate and progressively down-weighted.
STOCK_SHARE = 0.02


def compute_topic_shares(
    reviews: DataFrame,
    stop_words: Collection[str],
    topics: int = 12,
    passes: int = NUM_PASSES,
) -> DataFrame:
    """Return the ``leading_words``, review count (``reviews``) and ``share`` of reviews per window and topic.

    Each review is a mixture of topics, so ``reviews`` is fractional. Reviews with no content words
    cannot be assigned and are reported under a null topic.
    """
    ship_package(reviews.sparkSession)
    terms = F.array_distinct(
        text.content_tokens("review", {*stop_words, MISSING_TEXT})
    ).alias("terms")
    fold = F.pmod(F.hash("sent_at", "review"), F.lit(NUM_FOLDS)).alias("fold")
    documents = reviews.dropna(subset="review").select(sent_minute(), terms, fold)
    documents = materialize(
        documents.withColumn("buckets", F.transform("terms", _hash_bucket)), "fold"
    )
    vocabulary = (
        documents.select(F.explode("terms").alias("term")).groupBy("term").count()
    )
    vocabulary = materialize(
        vocabulary.withColumn("bucket", _hash_bucket(F.col("term")))
    )

    model = _fit(documents, vocabulary, topics, passes)
    broadcast_model = reviews.sparkSession.sparkContext.broadcast(model)
    mixture_udf = F.arrow_udf(
        lambda buckets: _to_list_array(broadcast_model.value.explain(buckets)[0]),
        "array<double>",
    )
    window_counts = (
        documents.select(
            "minute",
            F.when(F.array_size("buckets") > 0, mixture_udf("buckets")).alias(
                "mixture"
            ),
        )
        .select("minute", F.posexplode_outer("mixture").alias("topic", "weight"))
        .groupBy("minute", "topic")
        .agg(F.sum(F.coalesce("weight", F.lit(1.0))).alias("weight"))
        .groupBy(TREND_WINDOWS.of("minute").start.alias("window_start"), "topic")
        .agg(F.sum("weight").alias("reviews"))
    )
    return window_counts.select(
        "window_start",
        "topic",
        F.get(F.lit(_build_topic_names(model, vocabulary)), "topic").alias(
            "leading_words"
        ),
        "reviews",
        (
            F.col("reviews") / F.sum("reviews").over(Window.partitionBy("window_start"))
        ).alias("share"),
    )


@dataclass(frozen=True)
class _TopicModel:
    """LDA state: the observed ``buckets`` in ascending order, their weights and their weighted counts per topic."""

    buckets: np.ndarray
    weights: np.ndarray
    counts: np.ndarray

    @cached_property
    def _chances(self) -> np.ndarray:
        smoothed = self.counts + WORD_PRIOR
        return (smoothed / smoothed.sum(axis=0)).astype(np.float32)

    def explain(
        self, reviews: pa.ListArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each review's topic mixture, plus the model row index and expected topic counts of each term."""
        rows = np.searchsorted(self.buckets, reviews.flatten().to_numpy())
        review_indices = reviews.value_parent_indices().to_numpy()
        term_probs = self._chances[rows]
        weights = self.weights[rows, None]
        # Exclude each term's own counts: reviews are short, so it would otherwise reinforce its own assignment.
        leave_one_out_counts = np.float32(1)
        for _ in range(NUM_REFINEMENTS):
            counts = term_probs * leave_one_out_counts
            counts *= weights / counts.sum(axis=1, keepdims=True)
            totals = _sum_by_group(counts, review_indices, len(reviews))
            leave_one_out_counts = (totals + TOPIC_PRIOR).astype(np.float32)[
                review_indices
            ] - counts
        return (
            totals
            / np.maximum(totals.sum(axis=1, keepdims=True), np.finfo(float).tiny),
            rows,
            counts,
        )


def _fit(
    documents: DataFrame, vocabulary: DataFrame, topics: int, passes: int
) -> _TopicModel:
    bucket_counts = (
        vocabulary.groupBy("bucket")
        .agg(F.sum("count").alias("count"))
        .toArrow()
        .sort_by("bucket")
    )
    buckets = bucket_counts["bucket"].to_numpy()
    bucket_counts = bucket_counts["count"].to_numpy()
    weights = np.minimum(STOCK_SHARE * documents.count() / bucket_counts, 1) ** 2
    weights = (weights / weights.max(initial=1e-30)).astype(np.float32)
    initial_probs = np.random.default_rng(SEED).dirichlet(
        np.full(topics, INITIAL_CONCENTRATION), len(buckets)
    )
    model = _TopicModel(
        buckets, weights, initial_probs * (bucket_counts * weights)[:, None]
    )
    for step in range(passes * NUM_FOLDS if len(buckets) else 0):
        expected = NUM_FOLDS * _expected_counts(
            documents.where(F.col("fold") == step % NUM_FOLDS), model
        )
        model = _TopicModel(
            buckets,
            weights,
            model.counts + (step + 2) ** -0.2 * (expected - model.counts),
        )
    return model


def _expected_counts(documents: DataFrame, model: _TopicModel) -> np.ndarray:
    """Compute the expected counts per bucket and topic (the E-step), pre-aggregating within each partition."""
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(broadcast_model.value.counts.shape)
        for batch in batches:
            _, rows, counts = broadcast_model.value.explain(batch["buckets"])
            totals += _sum_by_group(counts, rows, len(totals))
        rows = np.flatnonzero(totals.any(axis=1))
        yield pa.record_batch({"row": rows, "counts": _to_list_array(totals[rows])})

    topic_sums = [
        F.sum(F.col("counts")[topic]) for topic in range(model.counts.shape[1])
    ]
    partial_counts = documents.select("buckets").mapInArrow(
        aggregate_partition, "row long, counts array<double>"
    )
    rows, *columns = (
        column.to_numpy()
        for column in partial_counts.groupBy("row").agg(*topic_sums).toArrow().columns
    )
    broadcast_model.destroy()
    expected = np.zeros(model.counts.shape)
    expected[rows] = np.column_stack(columns)
    return expected


def _build_topic_names(model: _TopicModel, vocabulary: DataFrame) -> list[str]:
    """Name each topic by joining the most frequent term from each of its top buckets."""
    top_buckets = model.buckets[
        np.argsort(-model.counts, axis=0, kind="stable")[:WORDS_PER_TOPIC_NAME]
    ].T
    most_frequent_term = F.min_by("term", F.struct(-F.col("count"), "term"))
    candidate_terms = vocabulary.where(
        F.col("bucket").isin(top_buckets.ravel().tolist())
    )
    term_by_bucket = dict(
        candidate_terms.groupBy("bucket").agg(most_frequent_term).collect()
    )
    return [
        " ".join(term_by_bucket[bucket] for bucket in buckets)
        for buckets in top_buckets.tolist()
    ]


def _hash_bucket(term: Column) -> Column:
    return F.pmod(F.hash(term), F.lit(NUM_BUCKETS))


def _sum_by_group(
    values: np.ndarray, groups: np.ndarray, group_count: int
) -> np.ndarray:
    return np.column_stack(
        [np.bincount(groups, column, group_count) for column in values.T]
    )


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )
