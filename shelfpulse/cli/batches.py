"""Batch commands, which run once and exit unless a refresh interval is set."""

import time
from argparse import Namespace
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.cli import arguments
from shelfpulse.cli.arguments import (
    CHECKPOINT,
    EXPORT,
    LEXICON,
    OUTPUT,
    SOURCE,
    STOP_WORDS,
    TOPIC,
    Argument,
    Command,
    argument,
    duration,
    utc_time,
)
from shelfpulse.jobs import backfill, end_to_end
from shelfpulse.jobs.compaction import CompactedTrends, SentimentTable
from shelfpulse.jobs.dashboards import (
    REFRESH_INTERVAL,
    Dashboard,
    SentimentDashboard,
    TrendDashboard,
)
from shelfpulse.jobs.export_state import export_state
from shelfpulse.jobs.learn_lexicon import learn_lexicon
from shelfpulse.jobs.load import load_new_files
from shelfpulse.jobs.publish import (
    DEFAULT_CAP,
    PAUSE_SECONDS,
    publish_export,
    publish_files,
    publish_paced,
)
from shelfpulse.models.rating_models import train_classifier
from shelfpulse.operators.exports import CHUNK_SIZE, audit_files
from shelfpulse.operators.revisions import file_inventory
from shelfpulse.plans.catalog import all_reports
from shelfpulse.sources import review_csv
from shelfpulse.sources.result_folders import (
    SENTIMENT,
    TRENDS,
    Sink,
    list_all_files,
    recent_rows,
    scan_folder,
)
from shelfpulse.streaming.intake import work_off_backlog

PREVIEW_ROWS = 50

CSV_PATH = argument("path", "a CSV file or a folder of them")
RESULT_FOLDER = argument("folder", "output folder of the streaming job")
RESULT = argument(
    "--output",
    "new folder for the result; its first rows are shown if omitted",
    default=None,
)
EVERY = argument(
    "--every",
    "keep refreshing at this interval, 30 seconds if none is given",
    type=duration,
    nargs="?",
    const=REFRESH_INTERVAL,
    default=None,
)
RANGE = (
    argument(
        "--since",
        "first UTC time to rebuild; from the beginning if omitted",
        type=utc_time,
        default=None,
    ),
    argument(
        "--until",
        "first UTC time not to rebuild; to the end if omitted",
        type=utc_time,
        default=None,
    ),
)

COMMANDS: list[Command] = []


def _command(name: str, *command_args: Argument) -> Callable[[Callable], Callable]:
    """Register the decorated function as a command, using its docstring as the help summary."""

    def register(handler: Callable) -> Callable:
        COMMANDS.append(Command(name, handler.__doc__, handler, command_args))
        return handler

    return register


def _dashboard_limit_arguments(sink: Sink) -> tuple[Argument, Argument]:
    """Build the arguments that limit how many batches or files a dashboard reads."""
    files_help = f"read so many of the newest files instead; {sink.files_per_refresh} for a folder of another writer"
    return (
        argument(
            "--batches",
            "how many of the newest batches to read",
            type=int,
            default=sink.batches_per_refresh,
        ),
        argument("--files", files_help, type=int, default=None),
    )


def _deliver(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(PREVIEW_ROWS, truncate=80)


def _serve(
    spark: SparkSession, dashboard: Dashboard, sink: Sink, args: Namespace
) -> None:
    """Refresh the dashboard once, or start a refresh at each ``--every`` interval, continuing after failures."""
    load_rows = partial(recent_rows, spark, args.folder, sink, args.batches, args.files)
    if args.every is None:
        dashboard.refresh(load_rows())
        return
    while True:
        time.sleep(
            max(
                0.0,
                args.every.total_seconds() - dashboard.try_refresh(load_rows).seconds,
            )
        )


@_command(
    "publish",
    CSV_PATH,
    TOPIC,
    argument("--reports", "folder for the list of skipped records and files"),
    argument("--cap", "most messages to send; all if omitted", type=int, default=None),
)
def _publish(spark: SparkSession, args: Namespace) -> None:
    """Publish the records of review CSV files as JSON messages."""
    publish_files(spark, args.path, args.topic, args.reports, args.cap)


@_command(
    "publish-export",
    EXPORT,
    TOPIC,
    argument("--cap", "most messages to send", type=int, default=DEFAULT_CAP),
)
def _publish_export(spark: SparkSession, args: Namespace) -> None:
    """Publish the first records of the merged export, the same ones on every run."""
    publish_export(arguments.export(spark, args), args.topic, args.cap)


@_command(
    "publish-paced",
    EXPORT,
    TOPIC,
    argument("--progress", "table that gets one row per delivery"),
    argument("--size", "records per delivery", type=int, default=CHUNK_SIZE),
    argument(
        "--pause", "seconds between deliveries", type=float, default=PAUSE_SECONDS
    ),
)
def _publish_paced(spark: SparkSession, args: Namespace) -> None:
    """Publish the whole merged export delivery by delivery, reporting after each."""
    publish_paced(
        arguments.export(spark, args), args.topic, args.progress, args.size, args.pause
    )


@_command("audit", CSV_PATH, RESULT)
def _audit(spark: SparkSession, args: Namespace) -> None:
    """Tell per CSV file whether it is usable and how many records would be sent."""
    _deliver(
        audit_files(review_csv.read_exports(spark, args.path), "file_name"), args.output
    )


@_command("load", argument("folder", "folder of CSV files"), OUTPUT, CHECKPOINT)
def _load(spark: SparkSession, args: Namespace) -> None:
    """Load the CSV files that are new since the last run into one typed table."""
    load_new_files(spark, args.folder, args.output, args.checkpoint)


@_command(
    "backlog",
    SOURCE,
    OUTPUT,
    CHECKPOINT,
    argument("--limit", "most messages per batch", type=int),
)
def _process_backlog(spark: SparkSession, args: Namespace) -> None:
    """Work off what a topic holds in numbered batches of bounded size."""
    work_off_backlog(spark, args.source, args.limit, args.output, args.checkpoint)


@_command(
    "export-state",
    argument("checkpoint", "checkpoint folder of the trend or sentiment job"),
    OUTPUT,
)
def _export_state(spark: SparkSession, args: Namespace) -> None:
    """Save what a stopped job holds in its open windows, and leave its checkpoint as it is."""
    export_state(spark, args.checkpoint, args.output)


@_command(
    "run-all",
    CSV_PATH,
    TOPIC,
    LEXICON,
    STOP_WORDS,
    argument("--home", "folder for both jobs"),
    RESULT,
)
def _run_all(spark: SparkSession, args: Namespace) -> None:
    """Publish CSV files, run the trend and sentiment jobs on the topic and total their outputs."""
    stop_words = arguments.stop_words(spark, args).stream
    lexicon = arguments.lexicon(spark, args)
    end_to_end.run_pipeline(
        spark, args.path, args.topic, stop_words, lexicon, args.home
    )
    _deliver(end_to_end.read_totals(spark, args.home), args.output)


@_command(
    "trend-dashboard",
    RESULT_FOLDER,
    OUTPUT,
    STOP_WORDS,
    EVERY,
    *_dashboard_limit_arguments(TRENDS),
)
def _trend_dashboard(spark: SparkSession, args: Namespace) -> None:
    """Refresh the top-10 and top-100 word lists from the trend job's newest batch."""
    _serve(
        spark,
        TrendDashboard(spark, args.output, arguments.stop_words(spark, args).full),
        TRENDS,
        args,
    )


@_command(
    "sentiment-dashboard",
    RESULT_FOLDER,
    OUTPUT,
    EVERY,
    *_dashboard_limit_arguments(SENTIMENT),
)
def _sentiment_dashboard(spark: SparkSession, args: Namespace) -> None:
    """Refresh each book's series and the labelled latest window from the sentiment job's newest batches."""
    _serve(spark, SentimentDashboard(spark, args.output), SENTIMENT, args)


@_command(
    "inventory",
    argument("--trends", "output folder of the trend job"),
    argument("--sentiment", "output folder of the sentiment job"),
    RESULT,
)
def _inventory(spark: SparkSession, args: Namespace) -> None:
    """Tell for each file of both output folders whether the dashboards read it, or why not."""
    files = list_all_files(spark, args.trends, TRENDS).unionByName(
        list_all_files(spark, args.sentiment, SENTIMENT)
    )
    _deliver(file_inventory(files), args.output)


@_command("compact-trends", RESULT_FOLDER, OUTPUT)
def _compact_trends(spark: SparkSession, args: Namespace) -> None:
    """Rewrite a trend folder as one table of current counts."""
    CompactedTrends(spark, args.output).rebuild(scan_folder(spark, args.folder, TRENDS))


@_command(
    "merge-sentiment",
    RESULT_FOLDER,
    OUTPUT,
    argument(
        "--since",
        "merge only files modified after this UTC time",
        type=utc_time,
        default=None,
    ),
)
def _merge_sentiment(spark: SparkSession, args: Namespace) -> None:
    """Merge a sentiment folder's files into a keyed table of current means."""
    SentimentTable(spark, args.output).merge(
        scan_folder(spark, args.folder, SENTIMENT, since=args.since)
    )


@_command("backfill-trends", SOURCE, OUTPUT, STOP_WORDS, *RANGE)
def _backfill_trends(spark: SparkSession, args: Namespace) -> None:
    """Rebuild hours of the word-count table from the retained topic."""
    time_range = backfill.TimeRange(args.since, args.until)
    stop_words = arguments.stop_words(spark, args).stream
    backfill.rebuild_word_trends(
        args.source.read(spark), stop_words, args.output, time_range
    )


@_command("backfill-sentiment", SOURCE, OUTPUT, LEXICON, *RANGE)
def _backfill_sentiment(spark: SparkSession, args: Namespace) -> None:
    """Rebuild days of the table of book sentiment by minute, hour and day."""
    time_range = backfill.TimeRange(args.since, args.until)
    backfill.rebuild_sentiment_rollup(
        args.source.read(spark), arguments.lexicon(spark, args), args.output, time_range
    )


@_command("backfill-vocabulary", SOURCE, OUTPUT, STOP_WORDS, *RANGE)
def _backfill_vocabulary(spark: SparkSession, args: Namespace) -> None:
    """Rebuild days of the table of mergeable vocabulary summaries per minute."""
    time_range = backfill.TimeRange(args.since, args.until)
    stop_words = arguments.stop_words(spark, args).stream
    backfill.rebuild_vocabulary_sketches(
        args.source.read(spark), stop_words, args.output, time_range
    )


@_command("learn-lexicon", EXPORT, OUTPUT, STOP_WORDS)
def _learn_lexicon(spark: SparkSession, args: Namespace) -> None:
    """Learn a lexicon for the sentiment job from the export's star ratings."""
    learn_lexicon(
        arguments.export(spark, args),
        arguments.stop_words(spark, args).full,
        args.output,
    )


@_command("train-classifier", EXPORT, OUTPUT)
def _train_classifier(spark: SparkSession, args: Namespace) -> None:
    """Train, save and test a classifier of positive and negative reviews."""
    train_classifier(arguments.export(spark, args), args.output)


@_command(
    "report",
    argument(
        "name", "one of: %(choices)s", choices=sorted(all_reports()), metavar="NAME"
    ),
    argument("--tables", "folder of the input tables"),
    RESULT,
)
def _report(spark: SparkSession, args: Namespace) -> None:
    """Run one of the ready-made reports over a folder of tables."""
    _deliver(all_reports()[args.name](spark, args.tables), args.output)
