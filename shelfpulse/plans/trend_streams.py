"""Streaming reports that run the trend job and its variants."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfpulse.functions.times import (
    EPOCH,
    MINUTE,
    timestamp_ntz_literal,
    from_epoch_micros,
)
from shelfpulse.jobs.dashboards import TrendDashboard
from shelfpulse.operators.topic_health import lossless_watermark_delay
from shelfpulse.plans.trial_runs import (
    build_arrival_replay,
    run_on_backlog,
    run_on_replay,
)
from shelfpulse.sources.result_folders import TRENDS, recent_rows
from shelfpulse.sources.tables import Tables
from shelfpulse.sources.topics import LATEST
from shelfpulse.storage.scratch import create_scratch_folder
from shelfpulse.streaming import live_tables, trends
from shelfpulse.streaming.replay import NO_DELAY, Replay
from shelfpulse.streaming.runner import Deployment
from shelfpulse.streaming.supervision import Supervisor

# How long before the topic's last arrival the job in start_from_latest_stream starts, stops and restarts.
START_STOP_RESTART = (60 * MINUTE, 40 * MINUTE, 20 * MINUTE)
BACKLOG, FIRST_RUN, DOWNTIME, SECOND_RUN = range(4)


def word_trends_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the trend job and return the latest count for each sliding window and word."""
    tables = Tables(spark, tables_dir)
    output_dir = run_on_backlog(
        tables, trends.start_word_trends, tables.stop_words().stream
    )
    return trends.read_word_trends(spark, output_dir)


def trend_job_to_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the trend job in arrival order and return the dashboard rankings, built from its entire last batch."""
    tables = Tables(spark, tables_dir)
    stop_words = tables.stop_words()
    output_dir = run_on_replay(
        tables,
        build_arrival_replay(tables),
        trends.start_word_trends,
        stop_words.stream,
    )
    dashboard = TrendDashboard(
        spark, create_scratch_folder(spark, "dashboard"), stop_words.full
    )
    dashboard.refresh(recent_rows(spark, output_dir, TRENDS))
    return dashboard.top_100()


def word_trends_late_drop_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the trend job in arrival order, so that its watermark drops late data."""
    tables = Tables(spark, tables_dir)
    output = run_on_replay(
        tables,
        build_arrival_replay(tables),
        trends.start_word_trends,
        tables.stop_words().stream,
    )
    return trends.read_word_trends(spark, output)


def word_trend_revisions_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the trend job's changelog per ten-minute arrival slot, without dropping late data."""
    tables = Tables(spark, tables_dir)
    replay = build_arrival_replay(tables)
    watermark_delay = lossless_watermark_delay(tables.read("review_messages"))
    output_dir = run_on_replay(
        tables,
        replay,
        trends.start_word_trends,
        tables.stop_words().stream,
        watermark=watermark_delay,
    )
    slot_start = F.get(
        F.lit(replay.delivered()).cast("array<bigint>"), F.col("batch_id").cast("int")
    )
    return trends.read_word_revisions(spark, output_dir).select(
        from_epoch_micros(slot_start).alias("batch_start"),
        "window_start",
        "word",
        "word_count",
    )


def closed_word_windows_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return word counts for the windows finalized by the watermark, each emitted once."""
    tables = Tables(spark, tables_dir)
    output_dir = run_on_backlog(
        tables, trends.start_closed_windows, tables.stop_words().stream
    )
    return trends.read_closed_windows(spark, output_dir)


def start_from_latest_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start the trend job from the latest offsets an hour before the last arrival, then stop and restart it.

    The job skips the initial backlog but still counts every message that arrives during the downtime.
    """
    tables = Tables(spark, tables_dir)
    messages = tables.read("review_messages")
    end: datetime = messages.agg(F.max("arrived_at")).first()[0] or EPOCH
    phase = sum(
        (F.col("arrived_at") >= timestamp_ntz_literal(end - delta)).cast("int")
        for delta in START_STOP_RESTART
    )
    scratch_dir = create_scratch_folder(spark, "stream")
    replay = Replay(spark, f"{scratch_dir}/replay")
    replay.stage(tables.read_texts("review_messages").withColumn("delivery", phase))

    deployment = Deployment.under(scratch_dir, NO_DELAY)
    stop_words = tables.stop_words().stream
    watermark_delay = lossless_watermark_delay(messages)
    for stopped_phase, running_phase in ((BACKLOG, FIRST_RUN), (DOWNTIME, SECOND_RUN)):
        replay.deliver(stopped_phase)
        with Supervisor(spark) as supervisor:
            stream = replay.topic.stream(spark, LATEST, deployment.checkpoint)
            supervisor.add(
                "word_trends",
                trends.start_word_trends(
                    stream, stop_words, deployment, watermark_delay
                ),
            )
            replay.deliver(running_phase)
            supervisor.catch_up()
    return trends.read_word_trends(spark, deployment.output)


def live_top_words_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the serving table of the top 100 words over the last few minutes."""
    tables = Tables(spark, tables_dir)
    output_dir = run_on_backlog(
        tables, live_tables.start_top_words, tables.stop_words().full
    )
    return live_tables.read_top_words(spark, output_dir)


def new_words_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the event time, message and book of each word's first occurrence."""
    tables = Tables(spark, tables_dir)
    output_dir = run_on_backlog(
        tables, live_tables.start_first_sightings, tables.stop_words().full
    )
    return live_tables.read_first_sightings(spark, output_dir)


def approx_window_cardinality_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate distinct word and book counts per window using fixed-size sketches."""
    tables = Tables(spark, tables_dir)
    output_dir = run_on_backlog(
        tables, trends.start_window_cardinalities, tables.stop_words().stream
    )
    return trends.read_window_cardinalities(spark, output_dir)
