"""Streaming query supervision: awaiting and stopping queries, and reporting micro-batch metrics."""

import logging
import time
from contextlib import ExitStack
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from shelfpulse.session import settings
from shelfpulse.storage.parquet import create_local_df, read_or_empty
from shelfpulse.streaming.runner import TRACK_STATE_ROWS_CONF

log = logging.getLogger(__name__)

POLL_SECONDS = 5
SAVE_SECONDS = 60

BATCH_METRICS_SCHEMA = """
    job string, batch_id bigint, started_at timestamp_ntz, input_rows bigint, duration_ms bigint,
    rows_per_second double, state_rows bigint, state_bytes bigint, released_state_rows bigint,
    late_rows_dropped bigint, watermark timestamp_ntz
"""


class BatchMetrics(NamedTuple):
    """Metrics for a single micro-batch of a job.

    Late rows are dropped after partial aggregation, so ``late_rows_dropped`` counts (window, key)
    pairs, not messages. ``state_rows`` is ``None`` when state row tracking is disabled.
    """

    job: str
    batch_id: int
    started_at: datetime
    input_rows: int
    duration_ms: int
    rows_per_second: float
    state_rows: int | None
    state_bytes: int
    released_state_rows: int
    late_rows_dropped: int
    watermark: datetime | None

    @classmethod
    def of(
        cls, job: str, progress: StreamingQueryProgress, track_state_rows: bool
    ) -> "BatchMetrics":
        state_operators = progress.stateOperators
        watermark = progress.eventTime.get("watermark")
        return cls(
            job=job,
            batch_id=progress.batchId,
            started_at=_parse_utc_timestamp(progress.timestamp),
            input_rows=progress.numInputRows,
            duration_ms=progress.batchDuration,
            rows_per_second=progress.numInputRows
            * 1000
            / max(progress.batchDuration, 1),
            state_rows=(
                sum(op.numRowsTotal for op in state_operators)
                if track_state_rows
                else None
            ),
            state_bytes=sum(op.memoryUsedBytes for op in state_operators),
            released_state_rows=sum(op.numRowsRemoved for op in state_operators),
            late_rows_dropped=sum(
                op.numRowsDroppedByWatermark for op in state_operators
            ),
            watermark=watermark and _parse_utc_timestamp(watermark),
        )


def _parse_utc_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text.removesuffix("Z"))


class Supervisor:
    """Context manager that monitors streaming queries and stops them all on exit, including on error.

    Each completed micro-batch is logged. If ``metrics_table`` is set, metrics are also appended to it on
    exit and at most once a minute, to avoid small files. Start queries inside the context so that they
    pick up the state row tracking it enables for that table.
    """

    def __init__(self, spark: SparkSession, metrics_table: str | None = None):
        self._spark = spark
        self._metrics_table = metrics_table
        self._queries: dict[str, StreamingQuery] = {}
        self._last_batch: dict[str, int] = {}
        self._unsaved: list[BatchMetrics] = []
        self._noted_at = self._saved_at = time.monotonic()
        self._changed_settings = ExitStack()

    def __enter__(self) -> "Supervisor":
        if self._metrics_table:
            self._changed_settings.enter_context(
                settings(self._spark, {TRACK_STATE_ROWS_CONF: "true"})
            )
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._changed_settings.close()
        for query in self._queries.values():
            query.stop()
        self._note_progress()
        self._save()

    def add(self, job: str, query: StreamingQuery) -> None:
        """Register a started query for monitoring under the name ``job``."""
        self._queries[job] = query

    def catch_up(self) -> None:
        """Block until every query has processed all data currently available in its source."""
        for query in self._queries.values():
            query.processAllAvailable()
        if time.monotonic() - self._noted_at >= POLL_SECONDS:
            self._note_progress()

    def await_termination(self) -> None:
        """Block until all queries terminate. If a query fails, raise its exception."""
        running = list(self._queries.values())
        while running:
            running = [
                query for query in running if not query.awaitTermination(POLL_SECONDS)
            ]
            self._note_progress()

    def _note_progress(self) -> None:
        for job, query in self._queries.items():
            for progress in query.recentProgress:
                batch_executed = "addBatch" in progress.durationMs
                if batch_executed and progress.batchId > self._last_batch.get(job, -1):
                    self._last_batch[job] = progress.batchId
                    self._unsaved.append(
                        BatchMetrics.of(job, progress, bool(self._metrics_table))
                    )
                    log.info("%s %s", self._unsaved[-1], progress.observedMetrics or "")
        self._noted_at = time.monotonic()
        if self._noted_at - self._saved_at >= SAVE_SECONDS:
            self._save()

    def _save(self) -> None:
        if self._unsaved and self._metrics_table:
            metrics_df = create_local_df(
                self._spark, self._unsaved, BATCH_METRICS_SCHEMA
            )
            metrics_df.coalesce(1).write.mode("append").parquet(self._metrics_table)
        self._unsaved.clear()
        self._saved_at = time.monotonic()


def read_metrics(spark: SparkSession, metrics_table: str) -> DataFrame:
    """Read the metrics table, which has one row per reported micro-batch."""
    return read_or_empty(spark, metrics_table, BATCH_METRICS_SCHEMA)
