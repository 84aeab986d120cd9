"""Publish reviews to a topic from CSV files or from the merged export."""

import logging
import time
import uuid
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shelfpulse.functions.payloads import encode_payload
from shelfpulse.operators import exports
from shelfpulse.operators.ranking import limit_by_id, add_row_numbers
from shelfpulse.sources import review_csv
from shelfpulse.sources.topics import Topic
from shelfpulse.storage.parquet import create_local_df, read_or_empty
from shelfpulse.storage.scratch import materialize, temporary_tables

log = logging.getLogger(__name__)

DEFAULT_CAP = 50_000
PAUSE_SECONDS = 0.2

PROGRESS = (
    "delivery_no bigint, sent bigint, total_sent bigint, reported_at timestamp_ntz"
)


@dataclass(frozen=True)
class PublishReport:
    """Sent and skipped counts for a run. ``details`` is the path to a ``file_name, reason, record, copies`` table."""

    sent: int
    skipped_records: int
    skipped_files: int
    details: str


def publish_files(
    spark: SparkSession,
    path: str,
    topic: Topic,
    reports_folder: str,
    cap: int | None = None,
) -> PublishReport:
    """Publish one message per record of the CSV files at or under ``path``.

    If ``cap`` is set, only the first ``cap`` records are sent, ordered by file name and position in the file.
    Records with too many fields and files without a title or text column are skipped and do not count toward
    the cap. They are written, with the skip reason, to a new table under ``reports_folder``.
    """
    with temporary_tables():
        # Parsing is expensive, so materialize it once for publishing, retries and the report.
        classified_df = materialize(
            _classify_records(review_csv.read_exports(spark, path))
        )
        log.info("Read %s; sending its records", path)
        valid_df = classified_df.where(F.col("payload").isNotNull())
        if cap is not None:
            valid_df = add_row_numbers(valid_df, ["file_name", "place"], "turn").where(
                F.col("turn") <= cap
            )
        sent_count = topic.publish(valid_df.select("payload"))
        details_path = f"{reports_folder}/skipped-{uuid.uuid4().hex}"
        skipped_counts = _write_skipped(
            classified_df.where(F.col("reason").isNotNull()), details_path
        )
    report = PublishReport(sent=sent_count, details=details_path, **skipped_counts)
    log.info("Published %s: %s", path, report)
    return report


def _classify_records(records_df: DataFrame) -> DataFrame:
    """Assign each record a ``payload`` or a skip ``reason``. Records with too many fields retain their raw text."""
    reason = F.col("reason")
    reviews_df = exports.with_cell_columns(
        records_df, title=exports.TITLE, review_text=exports.TEXT
    )
    payload = encode_payload(F.col("title"), F.col("review_text"))
    return reviews_df.withColumn("reason", exports.skip_reason()).select(
        "file_name",
        "place",
        "reason",
        F.when(reason == exports.TOO_MANY_CELLS, F.col("record")).alias("record"),
        F.when(reason.isNull() & F.col("record").isNotNull(), payload).alias("payload"),
    )


def _write_skipped(skipped_df: DataFrame, path: str) -> dict[str, int]:
    """Write one row per distinct skipped record (with its ``copies`` count) or skipped file, and return the totals."""
    observation = Observation()
    details_df = skipped_df.groupBy("file_name", "reason", "record").agg(
        F.count("record").alias("copies")
    )
    details_df.observe(
        observation,
        F.zeroifnull(F.sum("copies")).alias("skipped_records"),
        F.count_if(F.col("record").isNull()).alias("skipped_files"),
    ).write.parquet(path)
    return observation.get


def publish_export(
    export: DataFrame, topic: Topic, cap: int | None = DEFAULT_CAP
) -> int:
    """Publish the first ``cap`` records by ``row_id`` (all if ``None``) and return the number sent.

    Every message includes the ``row_id`` of its record.
    """
    selected_df = export if cap is None else limit_by_id(export, "row_id", cap)
    sent_count = topic.publish(_encode_payloads_with_row_id(selected_df))
    log.info("Published %d records of the export", sent_count)
    return sent_count


def publish_paced(
    export: DataFrame,
    topic: Topic,
    progress: str,
    size: int = exports.CHUNK_SIZE,
    pause_seconds: float = PAUSE_SECONDS,
) -> int:
    """Publish all records in throttled chunks of ``size``, by ascending ``row_id``, and return the number sent.

    After each chunk is written and before the next starts, its counts are logged and appended to the
    table at ``progress``. Every message includes its ``row_id`` and its chunk number as ``delivery_no``.
    """
    spark, total_sent = export.sparkSession, 0
    with temporary_tables():
        chunks_df = materialize(exports.chunk_progress(export, size)).orderBy(
            "chunk_no"
        )
        for chunk in chunks_df.toLocalIterator():
            if total_sent:
                time.sleep(pause_seconds)
            records_df = export.where(
                F.col("row_id").between(chunk.first_row_id, chunk.last_row_id)
            )
            chunk_no = F.lit(chunk.chunk_no).cast("bigint")
            sent_count = topic.publish(
                _encode_payloads_with_row_id(records_df).withColumn(
                    "delivery_no", chunk_no
                )
            )
            total_sent += sent_count
            progress_row = (
                chunk.chunk_no,
                sent_count,
                total_sent,
                datetime.now(UTC).replace(tzinfo=None),
            )
            create_local_df(spark, [progress_row], PROGRESS).write.mode(
                "append"
            ).parquet(progress)
            log.info(
                "Delivery %d: %d messages, %d so far",
                chunk.chunk_no,
                sent_count,
                total_sent,
            )
    log.info("Published %d records of the export", total_sent)
    return total_sent


def read_progress(spark: SparkSession, progress: str) -> DataFrame:
    """Read the progress rows that :func:`publish_paced` has written so far."""
    return read_or_empty(spark, progress, PROGRESS)


def _encode_payloads_with_row_id(records_df: DataFrame) -> DataFrame:
    return records_df.select(
        encode_payload(F.col("title"), F.col("review_text")).alias("payload"), "row_id"
    )
