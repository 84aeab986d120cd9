"""Commands that start a streaming job and wait for it to terminate."""

from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import timedelta
from functools import partial
from pkgutil import resolve_name
from typing import NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfpulse.cli import arguments
from shelfpulse.cli.arguments import Argument, Command, argument, duration
from shelfpulse.functions.times import MINUTE, SENTIMENT_WINDOWS, TREND_WINDOWS
from shelfpulse.models.custom_scorer import make_function_scorer
from shelfpulse.models.rating_models import load_or_train_rating_scorer
from shelfpulse.operators.sentiment import book_categories
from shelfpulse.sources.topics import EARLIEST, LATEST, KafkaTopic, Topic
from shelfpulse.streaming import intake, live_tables, sentiment, trends
from shelfpulse.streaming.runner import Deployment
from shelfpulse.streaming.supervision import Supervisor


class JobInput(NamedTuple):
    """A loader for a job's side input, and the CLI arguments that configure it."""

    load: Callable[[SparkSession, Namespace], object]
    arguments: Sequence[Argument]


STREAM_STOP_WORDS = JobInput(
    lambda spark, args: arguments.stop_words(spark, args).stream, [arguments.STOP_WORDS]
)
FULL_STOP_WORDS = JobInput(
    lambda spark, args: arguments.stop_words(spark, args).full, [arguments.STOP_WORDS]
)
CATEGORIES = JobInput(
    lambda spark, args: book_categories(arguments.export(spark, args)),
    [arguments.EXPORT],
)
LEXICON_SCORER = JobInput(
    lambda spark, args: sentiment.lexicon_scorer(
        arguments.lexicon(spark, args), args.modifiers or not args.lexicon
    ),
    [
        arguments.LEXICON,
        argument(
            "--modifiers",
            "heed negators and intensifiers, as the built-in scorer does",
            action="store_true",
        ),
    ],
)
MODEL_SCORER = JobInput(
    lambda spark, args: load_or_train_rating_scorer(
        arguments.export(spark, args), args.model
    ),
    [
        arguments.EXPORT,
        argument("--model", "folder of the model, which is trained at the first start"),
    ],
)
FUNCTION_SCORER = JobInput(
    lambda _spark, args: make_function_scorer(resolve_name(args.function)),
    [
        argument(
            "--function", "Python function from a text to its polarity, as MODULE:NAME"
        )
    ],
)

_COMMON_STREAM_ARGUMENTS = (
    arguments.SOURCE,
    arguments.OUTPUT,
    arguments.CHECKPOINT,
    argument(
        "--start",
        "where the very first start begins",
        choices=(LATEST, EARLIEST),
        default=LATEST,
    ),
    argument("--trigger", "time between batches", type=duration, default=MINUTE),
    argument("--once", "work off what is waiting, then stop", action="store_true"),
    argument(
        "--batch-limit",
        "most messages per batch, for a Kafka source",
        type=int,
        default=None,
    ),
    argument(
        "--batch-files",
        "most files per batch, for a folder as source",
        type=int,
        default=None,
    ),
    argument(
        "--state-partitions",
        "parts of the state, fixed at the first start",
        type=int,
        default=None,
    ),
    argument("--metrics", "table that gets one row per batch", default=None),
)


def _get_rate_limited_topic(args: Namespace) -> Topic:
    """Return the source topic with its per-batch limit: messages for Kafka, files for a directory."""
    if isinstance(args.source, KafkaTopic):
        if args.batch_files is not None:
            raise SystemExit(
                "--batch-files needs a folder as source; use --batch-limit for Kafka"
            )
        return replace(args.source, batch_limit=args.batch_limit)
    if args.batch_limit is not None:
        raise SystemExit(
            "--batch-limit needs a Kafka source; use --batch-files or the backlog command for a folder"
        )
    return replace(args.source, batch_files=args.batch_files)


def _build_stream_command(
    name: str,
    summary: str,
    start_query: Callable[..., StreamingQuery],
    *inputs: JobInput,
    watermark: timedelta | None = None,
) -> Command:
    """Build the command for a ``start_*`` function. Passing ``watermark`` adds ``--watermark`` with that default."""

    def run(spark: SparkSession, args: Namespace) -> None:
        messages = _get_rate_limited_topic(args).stream(
            spark, args.start, args.checkpoint
        )
        loaded_inputs = [job_input.load(spark, args) for job_input in inputs]
        trigger = None if args.once else args.trigger
        deployment = Deployment(
            args.output, args.checkpoint, trigger, args.state_partitions
        )
        options = {"watermark": args.watermark} if watermark else {}
        with Supervisor(spark, args.metrics) as supervisor:
            supervisor.add(
                name, start_query(messages, *loaded_inputs, deployment, **options)
            )
            supervisor.await_termination()

    job_arguments = [arg for job_input in inputs for arg in job_input.arguments]
    if watermark:
        job_arguments.append(
            argument(
                "--watermark",
                "how late a message may come",
                type=duration,
                default=watermark,
            )
        )
    return Command(name, summary, run, [*_COMMON_STREAM_ARGUMENTS, *job_arguments])


COMMANDS = (
    _build_stream_command(
        "trends",
        "Count words in sliding windows and keep writing the changed counts.",
        trends.start_word_trends,
        STREAM_STOP_WORDS,
        watermark=TREND_WINDOWS.watermark,
    ),
    _build_stream_command(
        "sentiment",
        "Average each book's sentiment in sliding windows and keep writing the changed means.",
        sentiment.start_book_sentiment,
        LEXICON_SCORER,
        watermark=SENTIMENT_WINDOWS.watermark,
    ),
    _build_stream_command(
        "model-sentiment",
        "Run the sentiment job with a scorer trained on star ratings, dropping nothing as late.",
        partial(sentiment.start_book_sentiment, watermark=None),
        MODEL_SCORER,
    ),
    _build_stream_command(
        "custom-sentiment",
        "Run the sentiment job with a Python function of your own as scorer.",
        sentiment.start_book_sentiment,
        FUNCTION_SCORER,
        watermark=SENTIMENT_WINDOWS.watermark,
    ),
    _build_stream_command(
        "top-words",
        "Keep a table of the hundred top words of the last few minutes.",
        live_tables.start_top_words,
        FULL_STOP_WORDS,
        watermark=TREND_WINDOWS.watermark,
    ),
    _build_stream_command(
        "sentiment-board",
        "Keep a table of labelled book sentiment for the latest window.",
        live_tables.start_sentiment_board,
        LEXICON_SCORER,
        watermark=SENTIMENT_WINDOWS.watermark,
    ),
    _build_stream_command(
        "closed-windows",
        "Write each window's word counts once, when the watermark closes it.",
        trends.start_closed_windows,
        STREAM_STOP_WORDS,
        watermark=TREND_WINDOWS.watermark,
    ),
    _build_stream_command(
        "cardinalities",
        "Estimate each window's different words and books.",
        trends.start_window_cardinalities,
        STREAM_STOP_WORDS,
    ),
    _build_stream_command(
        "categories",
        "Follow sentiment per category of book.",
        sentiment.start_category_sentiment,
        LEXICON_SCORER,
        CATEGORIES,
    ),
    _build_stream_command(
        "activity",
        "Keep each book's reviews per minute, from which its bursts are read.",
        sentiment.start_review_activity,
        LEXICON_SCORER,
    ),
    _build_stream_command(
        "book-records",
        "Keep each book's all-time sentiment.",
        live_tables.start_book_records,
        LEXICON_SCORER,
    ),
    _build_stream_command(
        "new-words",
        "Keep each word's first appearance.",
        live_tables.start_first_sightings,
        FULL_STOP_WORDS,
    ),
    _build_stream_command(
        "parse",
        "Decode the topic into a table of book, review and time.",
        intake.start_parsing,
    ),
    _build_stream_command(
        "quarantine",
        "Set aside the messages that yield no review.",
        intake.start_quarantine,
    ),
    _build_stream_command(
        "deduplicate", "Pass each review on once.", intake.start_deduplication
    ),
)
