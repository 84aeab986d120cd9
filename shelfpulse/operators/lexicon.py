"""Lexicon maintenance: find missing opinion words and estimate their polarities."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfpulse.functions import arrays, text
from shelfpulse.functions.numbers import snap_to_zero
from shelfpulse.functions.polarity import Lexicon, build_lookup
from shelfpulse.operators.graphs import WordGraph
from shelfpulse.storage.scratch import materialize


def lexicon_gaps(
    reviews: DataFrame,
    lexicon: Lexicon,
    stop_words: Collection[str],
    min_unmatched_reviews: int = 3,
) -> DataFrame:
    """Find unknown words in reviews that score 0 only because they have no lexicon match (``blind``)."""
    lookup_polarity = build_lookup(lexicon.polarities)
    return (
        reviews.where(text.is_scorable("review"))
        .select(F.array_distinct(text.tokens("review")).alias("tokens"))
        .select(
            F.size("tokens").alias("token_count"),
            arrays.evaluate_once(
                F.filter("tokens", lambda token: lookup_polarity(token).isNull())
            ).alias("unknown"),
        )
        .select(
            (F.size("unknown") == F.col("token_count")).alias("blind"),
            arrays.explode_outer_as("unknown", "word"),
        )
        .where(text.is_word("word", {*stop_words, *lexicon.modifiers}))
        .groupBy("word")
        .agg(F.count_if("blind").alias("blind_reviews"), F.count("*").alias("reviews"))
        .where(F.col("blind_reviews") >= min_unmatched_reviews)
        .withColumn("blind_share", F.col("blind_reviews") / F.col("reviews"))
    )


def learn_polarities(
    examples: DataFrame, stop_words: Collection[str], min_reviews: int = 10
) -> DataFrame:
    """Estimate each word's ``polarity`` from its relative frequency in positive and negative examples."""
    # Append a null sentinel to every review to compute both class totals in the same pass.
    tokens = F.array_append(
        F.array_distinct(text.tokens("review")), F.lit(None).cast("string")
    )
    counts = materialize(
        examples.select("is_positive", F.explode(tokens).alias("word"))
        .groupBy("word")
        .agg(
            F.count_if("is_positive").alias("positive_reviews"),
            F.count_if(~F.col("is_positive")).alias("negative_reviews"),
        )
    )
    class_totals = counts.where(F.col("word").isNull())
    positive_rate, negative_rate = (
        (F.col(name) + 1) / (class_totals.select(name).scalar() + 2)
        for name in ("positive_reviews", "negative_reviews")
    )
    return (
        counts.where(text.is_word("word", stop_words))
        .where(F.col("positive_reviews") + F.col("negative_reviews") >= min_reviews)
        .withColumn(
            "polarity",
            (positive_rate - negative_rate) / (positive_rate + negative_rate),
        )
    )


def propagate_polarities(
    reviews: DataFrame,
    lexicon: Lexicon,
    stop_words: Collection[str],
    iterations: int = 10,
) -> DataFrame:
    """Infer polarities for unknown words by label propagation between words joined by "and".

    Such words tend to share a polarity (Hatzivassiloglou and McKeown, 1997). Known words keep their
    polarity, while the others are iteratively set to the weighted mean of their neighbours.
    """
    left, right = (arrays.element_at_offset("tokens", offset) for offset in (-1, 1))
    ignored_words = {*stop_words, *lexicon.modifiers}
    pairs = (
        reviews.select(arrays.evaluate_once(text.tokens("review")).alias("tokens"))
        .select("tokens", arrays.posexplode_outer_as("tokens", "token"))
        .where(F.col("token") == "and")
        .select(left.alias("word_a"), right.alias("word_b"))
        .where(
            ~text.is_listed("word_a", ignored_words)
            & ~text.is_listed("word_b", ignored_words)
        )
    )
    seed_polarity = build_lookup(lexicon.polarities)(F.col("word"))
    return (
        WordGraph(pairs)
        .propagate(fixed=seed_polarity, iterations=iterations)
        .where(seed_polarity.isNull())
        .select(
            "word",
            F.col("strength").alias("support"),
            snap_to_zero(F.col("value")).alias("polarity"),
        )
    )
