"""Per-book sentiment aggregations over scored reviews (``book``, ``sent_at``, ``sentiment``).

Scores are partially aggregated to a count and a sum before any shuffle. This avoids skew from popular
books and gives exact means over longer periods instead of averages of averages.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfpulse.functions import arrays, labels, text
from shelfpulse.functions.payloads import MISSING_TEXT
from shelfpulse.functions.polarity import Lexicon, mean_polarity, token_polarities
from shelfpulse.functions.times import (
    DAY,
    MINUTE,
    SENTIMENT_WINDOWS,
    enclosing_periods,
    period_start_micros,
)
from shelfpulse.operators.lookup import LookupTable
from shelfpulse.operators.messages import explode_words, score_reviews
from shelfpulse.operators.ranking import add_row_numbers, top_per_group
from shelfpulse.operators.series import aggregate_preceding, total
from shelfpulse.operators.trends import most_frequent_first, sent_minute
from shelfpulse.storage.scratch import materialize

ASPECTS = ("plot", "characters", "writing", "pacing", "dialogue", "ending")


def score_aggregates() -> list[Column]:
    """Return aggregate expressions for the review count and sentiment sum."""
    return [F.count("*").alias("reviews"), F.sum("sentiment").alias("sum_sentiment")]


def merge_score_aggregates() -> list[Column]:
    """Return aggregate expressions that merge partial review counts and sentiment sums."""
    return [
        F.sum("reviews").alias("reviews"),
        F.sum("sum_sentiment").alias("sum_sentiment"),
    ]


def mean_from_aggregates() -> Column:
    """Compute the mean sentiment from the sentiment sum and review count."""
    return (F.col("sum_sentiment") / F.col("reviews")).alias("avg_sentiment")


def _drop_null_books(df: DataFrame) -> DataFrame:
    return df.where(F.col("book").isNotNull())


def _windowed_minute_aggregates(scored_reviews: DataFrame) -> DataFrame:
    """Aggregate scores by book and minute, then emit a row for each sliding window containing that minute."""
    minute_stats = (
        _drop_null_books(scored_reviews)
        .groupBy("book", sent_minute())
        .agg(*score_aggregates())
    )
    return minute_stats.select("*", SENTIMENT_WINDOWS.starts("minute"))


def window_means(scored_reviews: DataFrame) -> DataFrame:
    """Compute the review count and mean sentiment per sliding window and book."""
    stats = (
        _windowed_minute_aggregates(scored_reviews)
        .groupBy("window_start", "book")
        .agg(*merge_score_aggregates())
    )
    return stats.select("window_start", "book", "reviews", mean_from_aggregates())


def rollup(scored_reviews: DataFrame) -> DataFrame:
    """Compute each book's score count, sum and mean at minute, hour and day grain."""
    return (
        _drop_null_books(scored_reviews)
        .groupBy("book", sent_minute())
        .agg(*score_aggregates())
        .select("*", enclosing_periods("minute"))
        .groupBy("grain", "period_start", "book")
        .agg(*merge_score_aggregates())
        .select("*", mean_from_aggregates())
    )


def rank_books(scored_reviews: DataFrame, min_reviews: int = 5) -> DataFrame:
    """Rank books with at least ``min_reviews`` reviews by descending mean sentiment."""
    score = F.col("sentiment").cast("double")
    book_stats = (
        _drop_null_books(scored_reviews)
        .groupBy("book")
        .agg(
            F.count("*").alias("reviews"),
            F.avg(score).alias("avg_sentiment"),
            F.count_if(score >= labels.POSITIVE.lower_bound).alias("positive_reviews"),
            F.count_if(score < labels.NEUTRAL.lower_bound).alias("negative_reviews"),
        )
        .where(F.col("reviews") >= min_reviews)
    )
    return add_row_numbers(
        book_stats, [F.desc("avg_sentiment"), F.desc("reviews"), "book"], "place"
    )


def detect_sentiment_drops(
    scored_reviews: DataFrame,
    min_drop: float = 0.3,
    min_reviews: int = 2,
    min_baseline_reviews: int = 5,
) -> DataFrame:
    """Find windows where a book's mean is at least ``min_drop`` below the mean of all its earlier scores."""
    # Each minute starts exactly one window, so summing earlier windows' first minutes counts each prior score once.
    is_first_minute = F.col("minute") == F.col("window_start")
    window_stats = (
        _windowed_minute_aggregates(scored_reviews)
        .groupBy("window_start", "book")
        .agg(
            *merge_score_aggregates(),
            F.sum(F.when(is_first_minute, F.col("reviews"))).alias("opening_reviews"),
            F.sum(F.when(is_first_minute, F.col("sum_sentiment"))).alias("opening_sum"),
        )
    )
    with_history = aggregate_preceding(
        materialize(window_stats),
        keys=["book"],
        order="window_start",
        blocks=[period_start_micros("window_start", DAY)],
        past_reviews=total(F.col("opening_reviews")),
        past_sum=total(F.col("opening_sum")),
    )
    baseline = F.try_divide("past_sum", "past_reviews").alias("baseline")
    return (
        with_history.where(F.col("reviews") >= min_reviews)
        .where(F.col("past_reviews") >= min_baseline_reviews)
        .select("window_start", "book", "reviews", mean_from_aggregates(), baseline)
        .where(F.col("baseline") - F.col("avg_sentiment") >= min_drop)
    )


def words_behind_negative_windows(
    reviews: DataFrame,
    lexicon: Lexicon,
    stop_words: Collection[str],
    size: int = 5,
    min_reviews: int = 2,
) -> DataFrame:
    """Return the most frequent words for each book and window whose mean sentiment is labelled negative.

    Negative windows are identified first so that only their reviews are exploded into words.
    """
    negative_windows = window_means(score_reviews(reviews, lexicon)).where(
        (F.col("reviews") >= min_reviews)
        & (F.col("avg_sentiment") < labels.NEUTRAL.lower_bound)
    )
    window_minutes = [
        F.col("window_start") + F.lit(offset * MINUTE)
        for offset in range(SENTIMENT_WINDOWS.length // MINUTE)
    ]
    # Each minute belongs to a small, fixed number of windows, so the collected list is bounded.
    windows_by_minute = (
        negative_windows.withColumn("minute", F.explode(F.array(*window_minutes)))
        .groupBy("book", "minute")
        .agg(F.collect_list(F.struct("window_start", "avg_sentiment")).alias("windows"))
    )
    scorable = reviews.where(text.is_scorable("review")).select(
        "message_id", "book", sent_minute(), "review"
    )
    matched_reviews = LookupTable(windows_by_minute, ["book", "minute"]).join(
        scorable, spread_by="message_id"
    )
    word_counts = (
        explode_words(matched_reviews, stop_words, "book", "windows")
        .select("book", "word", F.inline("windows"))
        .groupBy("window_start", "book", "avg_sentiment", "word")
        .agg(F.count("*").alias("word_count"))
    )
    top_words = top_per_group(
        word_counts, ["window_start", "book"], size, most_frequent_first()
    )
    return top_words.select(
        "window_start", "book", "avg_sentiment", "place", "word", "word_count"
    )


def merge_title_variants(scored_reviews: DataFrame) -> DataFrame:
    """Aggregate sentiment by case- and whitespace-normalized title, keeping the most frequent spelling."""
    canonical_title = F.min_by("book", F.struct(-F.col("reviews"), F.col("book")))
    return (
        scored_reviews.groupBy("book")
        .agg(*score_aggregates())
        .withColumn("title_key", text.title_key("book"))
        .where(~F.col("title_key").isin("", MISSING_TEXT))
        .groupBy("title_key")
        .agg(
            canonical_title.alias("book"),
            F.count("*").alias("spellings"),
            *merge_score_aggregates(),
        )
        .select("title_key", "book", "spellings", "reviews", mean_from_aggregates())
    )


def labels_by_stars(scored_reviews: DataFrame) -> DataFrame:
    """Compute the distribution of the five sentiment labels for each rating (``stars``)."""
    label = labels.label_text(F.col("sentiment")).alias("sentiment_label")
    label_counts = scored_reviews.groupBy("stars", label).agg(
        F.count("*").alias("reviews"),
        F.count_if(F.col("hits") == 0).alias("without_hits"),
    )
    share = F.col("reviews") / F.sum("reviews").over(Window.partitionBy("stars"))
    return label_counts.select(
        "stars", "sentiment_label", "reviews", share.alias("share"), "without_hits"
    )


def book_categories(export_df: DataFrame) -> DataFrame:
    """Return the most frequent ``category`` for each ``book`` in the export."""
    return (
        export_df.where(F.col("title").isNotNull() & (F.col("category") != ""))
        .groupBy(F.col("title").alias("book"), "category")
        .count()
        .groupBy("book")
        .agg(
            F.min_by("category", F.struct(-F.col("count"), F.col("category"))).alias(
                "category"
            )
        )
    )


def aspect_means(
    reviews: DataFrame, lexicon: Lexicon, aspects: Collection[str] = ASPECTS
) -> DataFrame:
    """Count the ``sentences`` and ``reviews`` mentioning each aspect per book, and average the sentence scores.

    Sentences are aggregated within each review's row, so reviews can be counted without shuffling their IDs.
    """
    sentences = F.split("review", "[.!?]")
    mentioned_aspects = F.array_intersect(
        F.flatten("sentences"), F.lit(sorted(aspects))
    )
    matching_sentences = F.filter(
        "sentences", lambda tokens: F.array_contains(tokens, F.col("aspect"))
    )
    scores = F.transform(
        matching_sentences,
        lambda tokens: mean_polarity(token_polarities(tokens, lexicon)),
    )
    sentence_count = F.array_size("scores")
    score_sum = F.aggregate("scores", F.lit(0.0), lambda acc, x: acc + x)
    return (
        _drop_null_books(reviews)
        .where(text.is_scorable("review"))
        .select("book", sentences.alias("sentences"))
        .select(
            "book",
            arrays.evaluate_once(text.tokenize_texts("sentences")).alias("sentences"),
        )
        .select("*", F.explode(mentioned_aspects).alias("aspect"))
        .select("book", "aspect", arrays.evaluate_once(scores).alias("scores"))
        .groupBy("book", "aspect")
        .agg(
            F.sum(sentence_count).alias("sentences"),
            F.count("*").alias("reviews"),
            (F.sum(score_sum) / F.sum(sentence_count)).alias("avg_sentiment"),
        )
    )
