"""Helpers for starting streaming queries: sinks, triggers and state store configuration."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shelfpulse.functions.times import (
    MINUTE,
    format_duration,
    timestamp_to_ntz,
    ntz_to_timestamp,
)
from shelfpulse.session import settings, get_shuffle_partitions, get_unset_defaults
from shelfpulse.storage.change_log import BatchWriter, change_log_writer
from shelfpulse.storage.files import Location

EVENT_TIME = "event_time"

# Tracking the state row count adds a lookup to every write, so it is disabled unless metrics are persisted.
TRACK_STATE_ROWS_CONF = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"

# State grows with the vocabulary, so store it off-heap in RocksDB and checkpoint only the changelog.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.maintenanceInterval": "300s",
    "spark.sql.streaming.metricsEnabled": "true",
    TRACK_STATE_ROWS_CONF: "false",
}
# On a local file system, the default checkpoint manager spawns several processes per committed file,
# and the file system already stores a checksum for each file.
LOCAL_DISK_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}
_NO_DATA_BATCHES_CONF = "spark.sql.streaming.noDataMicroBatches.enabled"
_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"


@dataclass(frozen=True)
class Deployment:
    """A streaming job's output directory, dedicated checkpoint directory and trigger interval.

    With ``trigger=None`` the job processes all available data and then stops. ``state_partitions``
    takes effect only on the first start.
    """

    output: str
    checkpoint: str
    trigger: timedelta | None = MINUTE
    state_partitions: int | None = None

    @classmethod
    def under(cls, base_dir: str, trigger: timedelta | None = MINUTE) -> "Deployment":
        """Create a deployment with its output and checkpoint directories under ``base_dir``."""
        return cls(f"{base_dir}/output", f"{base_dir}/checkpoint", trigger)


def state_partitions(spark: SparkSession) -> int:
    """Return the default number of state partitions, which is fixed once a query first starts.

    Uses the session's shuffle partition count. A cluster's core count is unreliable, as executors may still
    be starting; only local mode without an explicit shuffle partition count uses one partition per core.
    """
    is_local_mode = spark.sparkContext.master.partition("[")[0] == "local"
    if is_local_mode and spark.conf.get(_SHUFFLE_PARTITIONS_CONF, None) is None:
        return spark.sparkContext.defaultParallelism
    return get_shuffle_partitions(spark)


def event_time() -> Column:
    """Return ``sent_at`` as the event-time timestamp used for watermarks and windows."""
    return ntz_to_timestamp("sent_at").alias(EVENT_TIME)


def with_watermark(df: DataFrame, delay: timedelta | None) -> DataFrame:
    """Set an event-time watermark of ``delay``, or return ``df`` unchanged if ``delay`` is ``None``."""
    return df if delay is None else df.withWatermark(EVENT_TIME, format_duration(delay))


def with_ntz_window(df: DataFrame) -> DataFrame:
    """Convert the bounds of ``window`` back to ``timestamp_ntz``."""
    bounds = [
        timestamp_to_ntz(f"window.{bound}").alias(bound) for bound in ("start", "end")
    ]
    return df.withColumn("window", F.struct(*bounds))


def start_foreach_batch(
    df: DataFrame,
    deployment: Deployment,
    write_batch: BatchWriter,
    mode: str = "update",
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``write_batch``, which must be idempotent.

    No-data micro-batches are disabled because the output cannot change without input.
    """
    writer = df.writeStream.outputMode(mode).foreachBatch(write_batch)
    return _start(df, writer, deployment, {_NO_DATA_BATCHES_CONF: "false"})


def start_change_log(windowed_df: DataFrame, deployment: Deployment) -> StreamingQuery:
    """Start a query that writes the windows updated by each micro-batch to the output directory."""
    write_batch = change_log_writer(
        windowed_df.sparkSession, deployment.output, deployment.checkpoint
    )
    return start_foreach_batch(with_ntz_window(windowed_df), deployment, write_batch)


def start_batch_summaries(
    df: DataFrame, deployment: Deployment, summarize: Callable[[DataFrame], DataFrame]
) -> StreamingQuery:
    """Start a query that writes partial aggregates per micro-batch, for ``change_log.read_merged``.

    The query is stateless and needs no watermark, so messages are counted however late or early they arrive.
    """
    write = change_log_writer(df.sparkSession, deployment.output, deployment.checkpoint)
    return start_foreach_batch(
        df,
        deployment,
        lambda batch, batch_id: write(summarize(batch), batch_id),
        mode="append",
    )


def start_parquet_append(df: DataFrame, deployment: Deployment) -> StreamingQuery:
    """Start a query that appends each row exactly once to the Parquet table in the output directory."""
    writer = (
        df.writeStream.outputMode("append")
        .format("parquet")
        .option("path", deployment.output)
    )
    return _start(df, writer, deployment, {_NO_DATA_BATCHES_CONF: "true"})


def _start(
    df: DataFrame,
    writer: DataStreamWriter,
    deployment: Deployment,
    required_conf: Mapping[str, str],
) -> StreamingQuery:
    spark = df.sparkSession
    if deployment.trigger is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=format_duration(deployment.trigger))
    defaults = STATE_DEFAULTS | (
        LOCAL_DISK_DEFAULTS if Location(spark, deployment.checkpoint).is_local() else {}
    )
    partitions_conf = {
        _SHUFFLE_PARTITIONS_CONF: str(
            deployment.state_partitions or state_partitions(spark)
        )
    }
    # A streaming query copies the session configuration when it starts.
    with settings(
        spark, get_unset_defaults(spark, defaults) | partitions_conf | required_conf
    ):
        return writer.option("checkpointLocation", deployment.checkpoint).start()
