"""Message ingestion and health reports for the review topic."""

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.operators import state_size, topic_health
from shelfpulse.plans.trial_runs import run_on_backlog
from shelfpulse.sources.tables import Tables
from shelfpulse.storage.scratch import create_scratch_folder
from shelfpulse.streaming import intake

BACKLOG_BATCHES = 5


def parse_messages_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the topic's messages into a persisted table of book, review and event time."""
    return intake.read_reviews(
        spark, run_on_backlog(Tables(spark, tables_dir), intake.start_parsing)
    )


def quarantine_messages_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine messages that cannot be parsed into a review, recording the reason for each."""
    output_dir = run_on_backlog(Tables(spark, tables_dir), intake.start_quarantine)
    return intake.read_quarantine(spark, output_dir).drop("payload")


def drop_retried_messages_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicate reviews that were delivered more than once because of retries."""
    output_dir = run_on_backlog(Tables(spark, tables_dir), intake.start_deduplication)
    return intake.read_reviews(spark, output_dir).select(
        "book", "review", "sent_at", "message_id"
    )


def rate_limited_intake_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consume at most a fifth of the backlog per micro-batch and return each message's batch number."""
    topic = Tables(spark, tables_dir).topic()
    max_batch_size = max(1, -(-topic.read(spark).count() // BACKLOG_BATCHES))
    scratch_dir = create_scratch_folder(spark, "intake")
    intake.work_off_backlog(
        spark,
        topic,
        max_batch_size,
        f"{scratch_dir}/output",
        f"{scratch_dir}/checkpoint",
    )
    ingested = intake.read_batches(spark, f"{scratch_dir}/output")
    return ingested.select("message_id", "partition_no", "log_offset", "batch_no")


def lost_offset_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the offset ranges that the broker has lost and consumers silently skip."""
    return topic_health.lost_offset_ranges(
        Tables(spark, tables_dir).read("review_messages")
    )


def topic_partition_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the message count, payload bytes and skew per topic partition and minute."""
    return topic_health.partition_load(
        Tables(spark, tables_dir).read("review_messages")
    )


def trigger_watermark_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return input row counts, both jobs' watermarks and late message counts per one-minute trigger."""
    return topic_health.trigger_log(Tables(spark, tables_dir).read("review_messages"))


def watermark_delay_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the messages that would be late under each candidate watermark delay."""
    return topic_health.count_late_by_delay(
        Tables(spark, tables_dir).read("review_messages")
    )


def open_state_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count each job's open (window, key) pairs per trigger, to size its state store before deployment."""
    tables = Tables(spark, tables_dir)
    return state_size.compute_state_size(tables.reviews(), tables.stop_words().stream)
