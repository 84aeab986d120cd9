"""Reports on batch sentiment scoring and on lexicon and model maintenance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfpulse.functions.polarity import build_lookup
from shelfpulse.jobs import backfill
from shelfpulse.jobs.learn_lexicon import learn_lexicon
from shelfpulse.models.rating_models import train_classifier
from shelfpulse.operators import lexicon, messages, sentiment, sketches
from shelfpulse.operators.ratings import get_rated_reviews
from shelfpulse.sources.english_lexicon import default_lexicon
from shelfpulse.sources.tables import Tables
from shelfpulse.storage.scratch import create_scratch_folder


def _load_scored_reviews(tables: Tables) -> DataFrame:
    return messages.score_reviews(tables.reviews(), tables.lexicon())


def score_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the polarity and opinion word count of each scorable review."""
    return _load_scored_reviews(Tables(spark, tables_dir)).select(
        "message_id", "book", "sent_at", "hits", "sentiment"
    )


def score_reviews_with_modifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each scorable review's polarity, adjusted for negators ("not good") and intensifiers ("very good")."""
    tables = Tables(spark, tables_dir)
    scored_df = messages.score_reviews_with_modifiers(
        tables.reviews(), tables.lexicon()
    )
    return scored_df.select("message_id", "hits", "modified", "sentiment")


def builtin_review_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the exported reviews with the built-in English lexicon and its modifiers, keeping their star ratings."""
    reviews_df = (
        Tables(spark, tables_dir)
        .read_texts("review_rows")
        .withColumnRenamed("review_text", "review")
    )
    return messages.score_reviews_with_modifiers(reviews_df, default_lexicon()).select(
        "row_id", "stars", "sentiment"
    )


def book_sentiment_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the streaming sentiment job's expected output for non-null books as a stateless batch query."""
    return sentiment.window_means(_load_scored_reviews(Tables(spark, tables_dir)))


def book_aspect_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the mean sentence-level sentiment per book and aspect, such as plot or writing."""
    tables = Tables(spark, tables_dir)
    return sentiment.aspect_means(tables.reviews(), tables.lexicon())


def book_sentiment_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roll up sentiment per book by minute, hour and day, with counts and sums for exact re-aggregation."""
    tables = Tables(spark, tables_dir)
    rollup_dir = create_scratch_folder(spark, "rollup")
    backfill.rebuild_sentiment_rollup(
        tables.read_texts("review_messages"), tables.lexicon(), rollup_dir
    )
    return backfill.read_sentiment_rollup(spark, rollup_dir).drop("day")


def book_sentiment_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank books with at least five reviews by mean sentiment, highest first."""
    return sentiment.rank_books(_load_scored_reviews(Tables(spark, tables_dir)))


def sentiment_drop_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return windows in which a book's mean sentiment falls well below its historical baseline."""
    return sentiment.detect_sentiment_drops(
        _load_scored_reviews(Tables(spark, tables_dir))
    )


def words_behind_negative_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the five most frequent words for each book and window labelled negative."""
    tables = Tables(spark, tables_dir)
    return sentiment.words_behind_negative_windows(
        tables.reviews(), tables.lexicon(), tables.stop_words().full
    )


def title_variant_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the mean sentiment per book, merging titles that differ only in case and whitespace."""
    return sentiment.merge_title_variants(
        _load_scored_reviews(Tables(spark, tables_dir))
    )


def approx_sentiment_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return approximate sentiment quantiles per book, to distinguish polarizing books from neutral ones."""
    return sketches.sentiment_quantiles(_load_scored_reviews(Tables(spark, tables_dir)))


def sentiment_versus_stars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the distribution of the five sentiment labels for each star rating."""
    tables = Tables(spark, tables_dir)
    rated_df = get_rated_reviews(tables.read_texts("review_rows"))
    return sentiment.labels_by_stars(messages.score_reviews(rated_df, tables.lexicon()))


def lexicon_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return out-of-vocabulary words from reviews that match no opinion word in the lexicon."""
    tables = Tables(spark, tables_dir)
    return lexicon.lexicon_gaps(
        tables.reviews(), tables.lexicon(), tables.stop_words().full
    )


def propagate_lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Propagate polarities from lexicon words to out-of-vocabulary words linked to them by "and"."""
    tables = Tables(spark, tables_dir)
    reviews_df = tables.read_texts("review_rows").select(
        F.col("review_text").alias("review")
    )
    return lexicon.propagate_polarities(
        reviews_df, tables.lexicon(), tables.stop_words().full
    )


def learn_word_polarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learn word polarities from star ratings and return them alongside the current lexicon's values."""
    tables = Tables(spark, tables_dir)
    lexicon_path = f"{create_scratch_folder(spark, 'lexicon')}/learned"
    learned_df = learn_lexicon(
        tables.read_texts("review_rows"), tables.stop_words().full, lexicon_path
    )
    return learned_df.withColumn(
        "lexicon_polarity", build_lookup(tables.lexicon().polarities)(F.col("word"))
    )


def train_sentiment_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train a classifier on star ratings and return its predictions for held-out reviews."""
    export_df = Tables(spark, tables_dir).read_texts("review_rows")
    return train_classifier(export_df, create_scratch_folder(spark, "classifier"))
