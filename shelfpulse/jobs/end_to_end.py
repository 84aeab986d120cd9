"""End-to-end pipeline: publish CSV files to a topic and consume it with the trend and sentiment jobs."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfpulse.functions.numbers import snap_to_zero
from shelfpulse.functions.polarity import Lexicon
from shelfpulse.functions.times import MINUTE, SENTIMENT_WINDOWS, TREND_WINDOWS
from shelfpulse.jobs.publish import PublishReport, publish_files
from shelfpulse.sources.topics import Topic
from shelfpulse.streaming import sentiment, trends
from shelfpulse.streaming.runner import Deployment
from shelfpulse.streaming.supervision import Supervisor


def run_pipeline(
    spark: SparkSession,
    csv_path: str,
    topic: Topic,
    stop_words: Collection[str],
    lexicon: Lexicon,
    base_dir: str,
) -> PublishReport:
    """Publish the files once, then run both jobs concurrently until they catch up with the topic.

    Each job has its own output and checkpoint under ``base_dir``, so either can be resumed
    independently.
    """
    report = publish_files(spark, csv_path, topic, f"{base_dir}/reports")
    scorer = sentiment.lexicon_scorer(lexicon)
    with Supervisor(spark) as jobs:
        jobs.add(
            "trends",
            trends.start_word_trends(
                topic.stream(spark), stop_words, _trends_deployment(base_dir)
            ),
        )
        jobs.add(
            "sentiment",
            sentiment.start_book_sentiment(
                topic.stream(spark), scorer, _sentiment_deployment(base_dir)
            ),
        )
        jobs.await_termination()
    return report


def read_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Aggregate the job outputs into a count per word, and a scored review count and mean sentiment per book.

    Sliding windows overlap, so sums are divided by the number of windows that contain each message.
    """
    word_totals_df = (
        trends.read_word_trends(spark, _trends_deployment(base_dir).output)
        .groupBy(F.lit("word").alias("kind"), F.col("word").alias("name"))
        .agg(
            F.expr(f"sum(word_count) div {TREND_WINDOWS.length // MINUTE}").alias(
                "total"
            )
        )
    )
    weighted_mean = F.sum(F.col("avg_sentiment") * F.col("reviews")) / F.sum("reviews")
    book_totals_df = (
        sentiment.read_book_sentiment(spark, _sentiment_deployment(base_dir).output)
        .groupBy(F.lit("book").alias("kind"), F.col("book").alias("name"))
        .agg(
            F.expr(f"sum(reviews) div {SENTIMENT_WINDOWS.length // MINUTE}").alias(
                "total"
            ),
            snap_to_zero(weighted_mean).alias("avg_sentiment"),
        )
    )
    return word_totals_df.unionByName(book_totals_df, allowMissingColumns=True)


def _trends_deployment(base_dir: str) -> Deployment:
    return Deployment.under(f"{base_dir}/trends", trigger=None)


def _sentiment_deployment(base_dir: str) -> Deployment:
    return Deployment.under(f"{base_dir}/sentiment", trigger=None)
