"""Streaming ingestion jobs that parse, quarantine, deduplicate or rate-limit messages."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfpulse import schemas
from shelfpulse.functions.times import HOUR, period_start_micros
from shelfpulse.operators.messages import REJECTION_REASONS, decode_messages
from shelfpulse.sources.offset_ranges import in_ranges, stream_ranges
from shelfpulse.sources.topics import KafkaTopic, Topic
from shelfpulse.storage.change_log import change_log_writer, read_changes
from shelfpulse.storage.files import Location, literal_pattern
from shelfpulse.storage.parquet import read_or_empty
from shelfpulse.storage.scratch import materialize, temporary_tables
from shelfpulse.streaming.replay import NO_DELAY
from shelfpulse.streaming.runner import (
    Deployment,
    start_parquet_append,
    start_foreach_batch,
)
from shelfpulse.streaming.supervision import Supervisor

REVIEWS = "message_id bigint, book string, review string, sent_at timestamp_ntz"
QUARANTINE = """
    message_id bigint, partition_no int, log_offset bigint, sent_at timestamp_ntz,
    payload_bytes bigint, reason string, payload binary
"""


def start_parsing(messages: DataFrame, deployment: Deployment) -> StreamingQuery:
    """Append each message's book and review to a table. Both are null if the message cannot be parsed."""
    reviews_df = decode_messages(messages).select(
        "message_id", "book", "review", "sent_at"
    )
    return start_parquet_append(reviews_df, deployment)


def start_deduplication(messages: DataFrame, deployment: Deployment) -> StreamingQuery:
    """Append reviews deduplicated by payload and ``sent_at``, no matter how late duplicates arrive.

    The output table serves as the deduplication state. It stores a digest of each payload and is partitioned
    by ``sent_hour``, so a batch reads only the digests for its own hours. Replaying a batch is idempotent.
    """
    dedup_keys = ["digest", "sent_at"]

    @temporary_tables()
    def append_new_reviews(batch_df: DataFrame, _batch_id: int) -> None:
        spark = batch_df.sparkSession
        reviews_df = materialize(batch_df.dropDuplicates(dedup_keys))
        # Safe to collect: one row per calendar hour, regardless of batch size.
        hours = reviews_df.select("sent_hour").distinct().collect()
        partitions = [
            Location(spark, deployment.output) / f"sent_hour={hour}"
            for (hour,) in hours
        ]
        if existing_paths := [
            literal_pattern(partition.path)
            for partition in partitions
            if partition.exists()
        ]:
            existing_df = spark.read.schema(
                reviews_df.select(*dedup_keys).schema
            ).parquet(*existing_paths)
            reviews_df = reviews_df.join(existing_df, dedup_keys, "left_anti")
        reviews_df.write.mode("append").partitionBy("sent_hour").parquet(
            deployment.output
        )

    reviews_df = decode_messages(messages).where(F.col("review").isNotNull())
    digest = F.unhex(F.sha2("payload", 256)).alias("digest")
    hour = period_start_micros("sent_at", HOUR).alias("sent_hour")
    hashed_df = reviews_df.select(
        "message_id", "book", "review", "sent_at", digest, hour
    )
    return start_foreach_batch(hashed_df, deployment, append_new_reviews, mode="append")


def read_reviews(spark: SparkSession, output: str) -> DataFrame:
    """Read the table written by :func:`start_parsing` or :func:`start_deduplication`."""
    return read_or_empty(spark, output, REVIEWS).drop("sent_hour")


def start_quarantine(messages: DataFrame, deployment: Deployment) -> StreamingQuery:
    """Append messages without a review to a quarantine table, with the rejection reason and raw payload.

    Each batch reports its counts per reason as the observed metric ``quarantined``.
    """
    rejected_df = (
        decode_messages(messages)
        .where(F.col("reason").isNotNull())
        .select(
            "message_id",
            "partition_no",
            "log_offset",
            "sent_at",
            F.zeroifnull(F.octet_length("payload"))
            .cast("bigint")
            .alias("payload_bytes"),
            "reason",
            "payload",
        )
    )
    reason_counts = [
        F.count_if(F.col("reason") == reason).alias(reason)
        for reason in REJECTION_REASONS
    ]
    return start_parquet_append(
        rejected_df.observe("quarantined", *reason_counts), deployment
    )


def read_quarantine(spark: SparkSession, output: str) -> DataFrame:
    """Read the table written by :func:`start_quarantine`."""
    return read_or_empty(spark, output, QUARANTINE)


def work_off_backlog(
    spark: SparkSession, topic: Topic, limit: int, output: str, checkpoint: str
) -> None:
    """Drain the backlog in ``topic`` to ``output`` in numbered batches of at most ``limit`` messages.

    Each batch consumes the next offsets of every partition and records them in the checkpoint. Rerunning
    after a stop, or after new messages arrive, ingests each remaining message exactly once.
    """
    if limit < 1:
        raise ValueError("A batch must be allowed at least one message")
    write_batch = change_log_writer(spark, output, checkpoint)
    with Supervisor(spark) as jobs:
        if isinstance(topic, KafkaTopic):
            stream_df = replace(topic, batch_limit=limit).stream(spark)
            jobs.add(
                "intake",
                start_foreach_batch(
                    stream_df,
                    Deployment(output, checkpoint, None),
                    write_batch,
                    mode="append",
                ),
            )
            jobs.await_termination()
            return
        backlog_df = topic.read(spark)

        def ingest_ranges(ranges_df: DataFrame, batch_id: int) -> None:
            write_batch(in_ranges(backlog_df, ranges_df.collect()), batch_id)

        if (stream_df := stream_ranges(backlog_df, limit, checkpoint)) is not None:
            jobs.add(
                "intake",
                start_foreach_batch(
                    stream_df,
                    Deployment(output, checkpoint, NO_DELAY),
                    ingest_ranges,
                    mode="append",
                ),
            )
            jobs.catch_up()


def read_batches(spark: SparkSession, output: str) -> DataFrame:
    """Read the messages ingested by :func:`work_off_backlog`, each with its ``batch_no``."""
    ingested_df = read_changes(spark, output, schemas.MESSAGES)
    return ingested_df.drop("generation").withColumnRenamed("batch_id", "batch_no")
