"""Batch reports on word trends and vocabulary."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfpulse.functions.times import EPOCH
from shelfpulse.jobs import backfill
from shelfpulse.models import similar_words as similarity
from shelfpulse.models.topics import compute_topic_shares
from shelfpulse.operators import cooccurrence, sketches, trends, vocabulary
from shelfpulse.sources.tables import Tables
from shelfpulse.storage.scratch import create_scratch_folder


def _load_minute_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = Tables(spark, tables_dir)
    return trends.minute_counts(tables.reviews(), tables.stop_words().full)


def word_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the occurrences, distinct reviews and distinct books for each word in the topic."""
    tables = Tables(spark, tables_dir)
    return vocabulary.word_frequencies(tables.reviews(), tables.stop_words().stream)


def word_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the trend job's expected output as a stateless batch query, assuming no data is dropped."""
    tables = Tables(spark, tables_dir)
    return trends.window_counts(
        trends.minute_counts(tables.reviews(), tables.stop_words().stream)
    )


def word_trends_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill the word-count table from the retained topic, including late messages and deduplicating retries."""
    tables = Tables(spark, tables_dir)
    path = create_scratch_folder(spark, "backfill")
    backfill.rebuild_word_trends(
        tables.read("review_messages"), tables.stop_words().stream, path
    )
    return backfill.read_word_trends(spark, path)


def top_words_per_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top 10 words for each window in the topic's history."""
    return trends.top_words_per_window(
        trends.window_counts(_load_minute_counts(spark, tables_dir))
    )


def rising_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find words whose relative frequency at least triples from one window to the next."""
    return trends.rising_words(_load_minute_counts(spark, tables_dir))


def top_word_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the start, length and best rank of each word's streaks in the top 10."""
    return trends.top_word_streaks(
        trends.window_counts(_load_minute_counts(spark, tables_dir))
    )


def trending_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the 10 most frequent bigrams per window."""
    tables = Tables(spark, tables_dir)
    return trends.trending_phrases(tables.reviews(), tables.stop_words().full)


def monthly_top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the export's top 10 words per review month, with their rank in the previous month."""
    tables = Tables(spark, tables_dir)
    return trends.monthly_top_words(
        tables.read_texts("review_rows"), tables.stop_words().full
    )


def forecast_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit each word's trend over the last ten minutes and forecast its count for the current minute."""
    tables = Tables(spark, tables_dir)
    max_event_time = (
        tables.read("review_messages").agg(F.max("sent_at")).first()[0] or EPOCH
    )
    return trends.forecast_counts(
        tables.reviews(), tables.stop_words().full, max_event_time
    )


def book_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the 10 most distinctive words in each book's reviews, ranked by TF-IDF."""
    tables = Tables(spark, tables_dir)
    return vocabulary.book_keywords(tables.reviews(), tables.stop_words().full)


def stop_word_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find candidate stop words that add noise to the trends."""
    tables = Tables(spark, tables_dir)
    return vocabulary.stop_word_candidates(tables.reviews(), tables.stop_words().full)


def word_associations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find word pairs that co-occur in reviews far more often than expected by chance."""
    tables = Tables(spark, tables_dir)
    return cooccurrence.find_associations(
        cooccurrence.WordSets(tables.reviews(), tables.stop_words().full)
    )


def word_theme_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster frequently co-occurring words into themes, so that each theme appears only once in a ranking."""
    tables = Tables(spark, tables_dir)
    return cooccurrence.find_theme_groups(
        cooccurrence.WordSets(tables.reviews(), tables.stop_words().full)
    )


def keyword_graph_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score words by their centrality in the word adjacency graph (TextRank)."""
    tables = Tables(spark, tables_dir)
    return cooccurrence.rank_keywords(tables.reviews(), tables.stop_words().full)


def approx_heavy_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the topic's heavy-hitter words, with memory usage independent of vocabulary size."""
    tables = Tables(spark, tables_dir)
    return sketches.find_heavy_hitters(tables.reviews(), tables.stop_words().full)


def approx_vocabulary_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate distinct word counts per minute, hour and day from persisted per-minute sketches."""
    tables = Tables(spark, tables_dir)
    path = create_scratch_folder(spark, "sketches")
    backfill.rebuild_vocabulary_sketches(
        tables.read_texts("review_messages"), tables.stop_words().stream, path
    )
    return sketches.vocabulary_rollup(backfill.read_vocabulary_sketches(spark, path))


def review_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit a topic model to the reviews and return each topic's share per window, labelled by its top terms."""
    tables = Tables(spark, tables_dir)
    return compute_topic_shares(tables.reviews(), tables.stop_words().full)


def similar_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the 10 most contextually similar words for each word that occurs at least five times in the export."""
    tables = Tables(spark, tables_dir)
    reviews = tables.read_texts("review_rows").select(
        F.col("review_text").alias("review")
    )
    return similarity.find_similar_words(reviews, tables.stop_words().full)
