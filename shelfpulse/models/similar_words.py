"""Distributional word similarity from co-occurrence counts.

A word's vector holds its positive pointwise mutual information (PPMI) with its context tokens (Levy,
Goldberg and Dagan, 2015), hashed to a fixed number of dimensions. Each value is weighted by the square
root of its count, so that a frequent word's many chance co-occurrences do not outweigh its typical
contexts. Unlike word2vec, this needs a single pass over the texts, uses only plain aggregations, and
gives the same result on any cluster.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfpulse.functions import arrays, text
from shelfpulse.models.neighbours import (
    DIMENSIONS,
    to_sparse_vector,
    find_nearest_words,
)
from shelfpulse.operators.lookup import LookupTable
from shelfpulse.storage.scratch import materialize

CONTEXT_OFFSETS = (-2, -1, 1, 2)
CONTEXT_SMOOTHING = 0.75
MIN_OCCURRENCES = 5


def build_word_vectors(reviews: DataFrame, stop_words: Collection[str]) -> DataFrame:
    """Build a ``vector`` for each content ``word`` that occurs at least ``MIN_OCCURRENCES`` times."""
    contexts = [
        F.struct(
            F.lit(offset).alias("offset"),
            arrays.element_at_offset("tokens", offset).alias("token"),
        )
        for offset in CONTEXT_OFFSETS
    ]
    # Stop words and review boundaries are informative, so they are kept as contexts.
    cooccurrences = materialize(
        reviews.select(text.tokens("review").alias("tokens"))
        .select("tokens", arrays.posexplode_outer_as("tokens", "word"))
        .where(text.is_content_token("word", stop_words))
        .select("word", F.explode(F.array(*map(F.xxhash64, contexts))).alias("context"))
        .groupBy("word", "context")
        .agg(F.count("*").alias("together"))
    )
    word_weights = LookupTable(
        cooccurrences.groupBy("word").agg(F.sum("together").alias("word_weight")),
        ["word"],
    )
    smoothed_count = F.pow(F.sum("together"), CONTEXT_SMOOTHING).alias("context_weight")
    contexts = LookupTable(
        cooccurrences.groupBy("context").agg(smoothed_count), ["context"]
    )
    total_context_weight = contexts.table.agg(F.sum("context_weight")).scalar()

    min_word_weight = MIN_OCCURRENCES * len(CONTEXT_OFFSETS)
    frequent = word_weights.join(cooccurrences, spread_by="context").where(
        F.col("word_weight") >= min_word_weight
    )
    pmi = F.ln(
        F.col("together")
        / F.col("word_weight")
        * total_context_weight
        / F.col("context_weight")
    )
    return (
        contexts.join(frequent, spread_by="word")
        .where(pmi > 0)
        .groupBy("word", F.pmod("context", F.lit(DIMENSIONS)).alias("dimension"))
        .agg(F.sum(pmi * F.sqrt("together") * F.signum("context")).alias("value"))
        .groupBy("word")
        .agg(to_sparse_vector("dimension", "value"))
    )


def find_similar_words(
    reviews: DataFrame, stop_words: Collection[str], count: int = 10
) -> DataFrame:
    """Return the ``count`` most similar words for each content word that occurs at least ``MIN_OCCURRENCES`` times."""
    return find_nearest_words(build_word_vectors(reviews, stop_words), count)
