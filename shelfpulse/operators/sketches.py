"""Approximate aggregations using mergeable sketches of bounded size."""

import math
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfpulse.functions.times import enclosing_periods
from shelfpulse.operators.messages import explode_words
from shelfpulse.operators.trends import sent_minute

REGISTER_BITS = 14
QUANTILE_ACCURACY = 1000
MERGE_GROUPS = 256


def distinct_sketch(column: Column | str) -> Column:
    """Aggregate a column into a HyperLogLog sketch of at most 16 KiB, with a standard error under 1%."""
    # Hash first so that empty strings are counted; the sketch would otherwise ignore them.
    return F.hll_sketch_agg(
        F.when(F.isnotnull(column), F.xxhash64(column)), REGISTER_BITS
    )


def minute_vocabularies(reviews: DataFrame, stop_words: Collection[str]) -> DataFrame:
    """Compute total word ``occurrences`` and a distinct-word ``sketch`` per ``minute``."""
    words = explode_words(reviews, stop_words, sent_minute())
    return words.groupBy("minute").agg(
        F.count("*").alias("occurrences"), distinct_sketch("word").alias("sketch")
    )


def vocabulary_rollup(minute_sketches: DataFrame) -> DataFrame:
    """Roll up per-minute sketches into total and approximate distinct word counts by minute, hour and day."""
    period_sketches = minute_sketches.select(
        "occurrences", "sketch", enclosing_periods("minute")
    )
    return period_sketches.groupBy("grain", "period_start").agg(
        F.sum("occurrences").alias("occurrences"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_words"),
    )


def find_heavy_hitters(
    reviews: DataFrame, stop_words: Collection[str], min_share: float = 0.002
) -> DataFrame:
    """Return every word with at least ``min_share`` of all occurrences, and none with less than half that share.

    A frequent-items sketch with ``m`` counters has an error bound of ``3.5 / m`` of all occurrences.
    It is sized to keep the error below ``min_share / 8``. Partial sketches are merged in two stages
    so that no single task receives them all.
    """
    num_counters = math.ceil(3.5 * 8 / min_share)
    num_candidates = math.ceil(2 / min_share)
    return (
        explode_words(
            reviews, stop_words, (F.spark_partition_id() % MERGE_GROUPS).alias("group")
        )
        .groupBy("group")
        .agg(
            F.count("*").alias("words"),
            F.expr(f"approx_top_k_accumulate(word, {num_counters})").alias("sketch"),
        )
        # Group by a constant so that empty input yields no rows instead of an invalid sketch.
        .groupBy(F.lit("all"))
        .agg(
            F.sum("words").alias("total_words"),
            F.expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
        )
        .select(
            F.inline(F.expr(f"approx_top_k_estimate(sketch, {num_candidates})")),
            "total_words",
        )
        .toDF("word", "estimated_count", "total_words")
        .where(F.col("estimated_count") >= 0.75 * min_share * F.col("total_words"))
    )


def sentiment_quantiles(scored_reviews: DataFrame) -> DataFrame:
    """Compute each book's review count and approximate 10th, 50th and 90th sentiment percentiles."""
    percentiles = (10, 50, 90)
    quantiles = F.percentile_approx(
        "sentiment", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    return (
        scored_reviews.where(F.col("book").isNotNull())
        .groupBy("book")
        .agg(
            F.count("*").alias("reviews"),
            *(
                quantiles[index].alias(f"p{percentile}")
                for index, percentile in enumerate(percentiles)
            ),
        )
    )
