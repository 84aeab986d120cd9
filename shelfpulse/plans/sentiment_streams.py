"""Reports that run the streaming sentiment job and its variants."""

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.jobs.dashboards import SentimentDashboard
from shelfpulse.jobs.export_state import OPEN_WINDOWS_SCHEMA, export_state
from shelfpulse.models.rating_models import load_or_train_rating_scorer
from shelfpulse.operators.sentiment import book_categories
from shelfpulse.plans.trial_runs import (
    JobStarter,
    build_arrival_replay,
    run_on_backlog,
    run_on_replay,
)
from shelfpulse.sources.result_folders import SENTIMENT, recent_rows
from shelfpulse.sources.tables import Tables
from shelfpulse.storage.scratch import create_scratch_folder
from shelfpulse.streaming import live_tables, sentiment, trends
from shelfpulse.streaming.replay import NO_DELAY
from shelfpulse.streaming.runner import Deployment
from shelfpulse.streaming.sentiment import lexicon_scorer
from shelfpulse.streaming.supervision import Supervisor, read_metrics


def book_sentiment_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the sentiment job and return the latest mean for each sliding window and book."""
    tables = Tables(spark, tables_dir)
    output_dir = run_on_backlog(
        tables, sentiment.start_book_sentiment, lexicon_scorer(tables.lexicon())
    )
    return sentiment.read_book_sentiment(spark, output_dir).drop("reviews")


def sentiment_job_to_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the sentiment job in arrival order and return the dashboard series for the last twelve complete batches."""
    tables = Tables(spark, tables_dir)
    scorer = lexicon_scorer(tables.lexicon())
    output_dir = run_on_replay(
        tables, build_arrival_replay(tables), sentiment.start_book_sentiment, scorer
    )
    dashboard = SentimentDashboard(spark, create_scratch_folder(spark, "dashboard"))
    dashboard.refresh(recent_rows(spark, output_dir, SENTIMENT))
    return dashboard.series()


def book_sentiment_late_drop_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the sentiment job on messages replayed in arrival order, so the watermark drops late data."""
    tables = Tables(spark, tables_dir)
    scorer = lexicon_scorer(tables.lexicon())
    output_dir = run_on_replay(
        tables, build_arrival_replay(tables), sentiment.start_book_sentiment, scorer
    )
    return sentiment.read_book_sentiment(spark, output_dir).drop("window_end")


def model_sentiment_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the sentiment job with a scorer trained on the export's star ratings."""
    tables = Tables(spark, tables_dir)
    scorer = load_or_train_rating_scorer(
        tables.read_texts("review_rows"), create_scratch_folder(spark, "model")
    )
    output_dir = run_on_backlog(
        tables, sentiment.start_book_sentiment, scorer, watermark=None
    )
    return (
        sentiment.read_book_sentiment(spark, output_dir)
        .dropna(subset="book")
        .drop("window_end")
    )


def category_sentiment_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the mean sentiment per sliding window and category, using book categories from the export."""
    tables = Tables(spark, tables_dir)
    scorer = lexicon_scorer(tables.lexicon())
    categories = book_categories(tables.read("review_rows"))
    output_dir = run_on_backlog(
        tables, sentiment.start_category_sentiment, scorer, categories
    )
    return sentiment.read_category_sentiment(spark, output_dir)


def live_sentiment_board_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the serving table of books and their sentiment labels for the latest window."""
    tables = Tables(spark, tables_dir)
    output_dir = run_on_backlog(
        tables, live_tables.start_sentiment_board, lexicon_scorer(tables.lexicon())
    )
    return live_tables.read_sentiment_board(spark, output_dir)


def book_running_sentiment_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return cumulative sentiment statistics for each book."""
    tables = Tables(spark, tables_dir)
    output_dir = run_on_backlog(
        tables, live_tables.start_book_records, lexicon_scorer(tables.lexicon())
    )
    return live_tables.read_book_records(spark, output_dir)


def book_review_bursts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessionize each book's reviews into bursts and return the review count and mean sentiment per burst."""
    tables = Tables(spark, tables_dir)
    output_dir = run_on_backlog(
        tables, sentiment.start_review_activity, lexicon_scorer(tables.lexicon())
    )
    return sentiment.read_bursts(spark, output_dir)


def stream_runtime_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run both jobs concurrently and return per-batch input, duration, throughput, state and late-drop metrics."""
    tables = Tables(spark, tables_dir)
    replay = build_arrival_replay(tables)
    scratch_dir = create_scratch_folder(spark, "streams")
    with Supervisor(spark, f"{scratch_dir}/metrics") as supervisor:
        for name, (start_job, job_arg) in zip(
            ("word_trends", "book_sentiment"), _get_job_specs(tables), strict=True
        ):
            deployment = Deployment.under(f"{scratch_dir}/{name}", NO_DELAY)
            supervisor.add(
                name, start_job(replay.topic.stream(spark), job_arg, deployment)
            )
        replay.feed(supervisor)
    return read_metrics(spark, f"{scratch_dir}/metrics")


def export_checkpoint_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run both jobs until they stop and return the open-window state from their checkpoints."""
    tables = Tables(spark, tables_dir)
    scratch_dir = create_scratch_folder(spark, "streams")
    deployments = [
        Deployment.under(f"{scratch_dir}/{name}", trigger=None)
        for name in ("trends", "sentiment")
    ]
    with Supervisor(spark) as supervisor:
        for deployment, (start_job, job_arg) in zip(
            deployments, _get_job_specs(tables), strict=True
        ):
            supervisor.add(
                start_job.__name__,
                start_job(tables.message_stream(), job_arg, deployment),
            )
        supervisor.await_termination()
    for index, deployment in enumerate(deployments):
        export_state(spark, deployment.checkpoint, f"{scratch_dir}/state/{index}")
    return spark.read.schema(OPEN_WINDOWS_SCHEMA).parquet(
        f"{scratch_dir}/state", recursiveFileLookup=True
    )


def _get_job_specs(tables: Tables) -> list[tuple[JobStarter, object]]:
    """Return each job's start function and argument: stop words for trends, a scorer for sentiment."""
    return [
        (trends.start_word_trends, tables.stop_words().stream),
        (sentiment.start_book_sentiment, lexicon_scorer(tables.lexicon())),
    ]
