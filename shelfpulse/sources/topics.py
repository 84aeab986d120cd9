"""Kafka and folder-backed message topics. Both return rows with the ``schemas.MESSAGES`` schema."""

import json
import logging
import re
import time
import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from urllib.parse import urlsplit

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shelfpulse import schemas
from shelfpulse.functions.polarity import build_lookup
from shelfpulse.functions.positions import row_index_in_partition
from shelfpulse.functions.times import epoch_micros, from_epoch_micros, timestamp_to_ntz
from shelfpulse.storage.files import Location, literal_pattern

log = logging.getLogger(__name__)

DEFAULT_TOPIC = "book_reviews"
EARLIEST = "earliest"
LATEST = "latest"
DELIVERY_RETRIES = 5
OFFSET_BITS = 44
ENDS_FILE = "_ends.json"

EndOffsets = list[dict[str, int]]
"""The ``next_offset`` and ``last_arrival`` (epoch microseconds) of each ``partition_no``."""


def _message_id(partition_no: Column, log_offset: Column) -> Column:
    return F.shiftleft(partition_no.cast("bigint"), OFFSET_BITS) + log_offset


def _observe_row_count(df: DataFrame) -> tuple[DataFrame, Observation]:
    observation = Observation()
    return df.observe(observation, F.count("*").alias("sent")), observation


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath."""

    servers: str
    name: str = DEFAULT_TOPIC
    batch_limit: int | None = None

    def read_options(self, start: str) -> dict[str, str]:
        """Return connector options for reading. Offsets no longer available on the broker are skipped."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": start,
            "failOnDataLoss": "false",
        }
        if self.batch_limit is not None:
            options["maxOffsetsPerTrigger"] = str(self.batch_limit)
        return options

    def write_options(self) -> dict[str, str]:
        """Return connector options for publishing."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            "kafka.retries": str(DELIVERY_RETRIES),
        }

    @staticmethod
    def as_messages(records: DataFrame) -> DataFrame:
        """Convert Kafka records to messages, using the record timestamp for both ``sent_at`` and ``arrived_at``."""
        return records.select(
            _message_id(F.col("partition"), F.col("offset")).alias("message_id"),
            "topic",
            F.col("partition").alias("partition_no"),
            F.col("offset").alias("log_offset"),
            F.col("key").alias("msg_key"),
            F.col("value").alias("payload"),
            timestamp_to_ntz("timestamp").alias("sent_at"),
            timestamp_to_ntz("timestamp").alias("arrived_at"),
        )

    @staticmethod
    def as_records(payloads: DataFrame) -> DataFrame:
        """Convert payloads to keyless Kafka records. Columns other than ``payload`` become headers."""
        headers = [
            F.struct(F.lit(name), F.col(name).cast("string"))
            for name in payloads.drop("payload").columns
        ]
        return payloads.select(
            F.col("payload").alias("value"),
            F.array(*headers)
            .cast("array<struct<key: string, value: binary>>")
            .alias("headers"),
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages that the brokers retain."""
        return self.as_messages(
            spark.read.load(format="kafka", **self.read_options(EARLIEST))
        )

    def stream(
        self, spark: SparkSession, start: str = EARLIEST, checkpoint: str = ""
    ) -> DataFrame:
        """Read the topic as a stream. The connector stores the starting offsets in the checkpoint."""
        return self.as_messages(
            spark.readStream.load(format="kafka", **self.read_options(start))
        )

    def publish(self, payloads: DataFrame) -> int:
        """Publish each ``payload`` with at-least-once delivery and return the message count."""
        records, observation = _observe_row_count(self.as_records(payloads))
        records.write.save(format="kafka", **self.write_options())
        return observation.get["sent"]


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files, for archives and deployments without a broker.

    Each write task appends to one partition, so the partition count scales with the input size.
    ``batch_files`` limits the files per micro-batch; by default a stream reads all available files.
    A folder supports only one publisher at a time.
    """

    path: str
    name: str = DEFAULT_TOPIC
    batch_files: int | None = None
    retry_pause_seconds: float = 1.0

    def read(self, spark: SparkSession, schema: str = schemas.MESSAGES) -> DataFrame:
        """Read all messages. Pass a wider ``schema`` to include extra columns published with them."""
        self._create(spark)
        return spark.read.schema(schema).parquet(self.path, recursiveFileLookup=True)

    def stream(
        self, spark: SparkSession, start: str = EARLIEST, checkpoint: str = ""
    ) -> DataFrame:
        """Read the topic as a stream, skipping files that are deleted before they are read.

        As with Kafka, ``start`` applies only the first time that ``checkpoint`` is used. Restarts reuse
        those starting offsets, so messages that arrived while the job was stopped are still read.
        """
        if start not in (EARLIEST, LATEST):
            raise ValueError(
                f"A folder topic starts at {EARLIEST!r} or {LATEST!r}, not {start!r}"
            )
        if start == LATEST and not checkpoint:
            raise ValueError(
                "Starting at the latest offsets needs the job's checkpoint folder"
            )
        self._create(spark)
        # Use a glob pattern so that the path can be either a single file or a folder.
        parent, slash, name = literal_pattern(self.path.rstrip("/")).rpartition("/")
        rate_limit_options = (
            {} if self.batch_files is None else {"maxFilesPerTrigger": self.batch_files}
        )
        messages = (
            spark.readStream.schema(schemas.MESSAGES)
            .options(
                recursiveFileLookup=True, ignoreMissingFiles=True, **rate_limit_options
            )
            .parquet(f"{parent}{slash}{{{name}}}")
        )
        return (
            messages.where(self._is_after_start(spark, start, checkpoint))
            if checkpoint
            else messages
        )

    def publish(self, payloads: DataFrame) -> int:
        """Append each ``payload``, with any extra columns, and return the message count.

        A delivery is written to a hidden staging folder and committed atomically by renaming it, so
        consumers never see partial writes and retries cannot create duplicates.
        """
        last_delivery_id, end_offsets = self._ends(payloads.sparkSession)
        messages = self._as_messages(payloads, end_offsets)
        for retries_left in reversed(range(DELIVERY_RETRIES + 1)):
            try:
                return self._deliver(messages, last_delivery_id + 1, end_offsets)
            except (OSError, Py4JJavaError, PySparkException) as error:
                if not retries_left or isinstance(error, AnalysisException):
                    raise
                log.warning(
                    "Delivery to %s failed, %d retries left: %s",
                    self.path,
                    retries_left,
                    error,
                )
                time.sleep(self.retry_pause_seconds)

    def _deliver(
        self, messages: DataFrame, delivery_id: int, end_offsets: EndOffsets
    ) -> int:
        """Commit a delivery together with the updated end offsets of all partitions."""
        spark = messages.sparkSession
        topic_dir = Location(spark, self.path)
        attempt_dir = topic_dir / f"_delivery-{uuid.uuid4().hex}"
        staging_dir = attempt_dir / "messages"
        observed_df, observation = _observe_row_count(messages)
        try:
            observed_df.write.parquet(staging_dir.path)
            staged_df = spark.read.schema(schemas.MESSAGES).parquet(
                literal_pattern(staging_dir.path)
            )
            new_end_offsets = {
                end["partition_no"]: end
                for end in end_offsets + _get_end_offsets(staged_df)
            }
            (staging_dir / ENDS_FILE).write(
                json.dumps(list(new_end_offsets.values())).encode()
            )
            staging_dir.move_to(
                topic_dir / f"delivery-{delivery_id}-{uuid.uuid4().hex}"
            )
        finally:
            attempt_dir.discard()
        return observation.get["sent"]

    def _as_messages(self, payloads: DataFrame, end_offsets: EndOffsets) -> DataFrame:
        now = timestamp_to_ntz(F.current_timestamp())
        indexed_df = payloads.withColumns(
            {
                "partition_no": F.spark_partition_id(),
                "position": row_index_in_partition(),
            }
        )
        log_offset = _next_offset(end_offsets) + F.col("position")
        return indexed_df.select(
            _message_id(F.col("partition_no"), log_offset).alias("message_id"),
            F.lit(self.name).alias("topic"),
            "partition_no",
            log_offset.alias("log_offset"),
            F.lit(None).cast("binary").alias("msg_key"),
            "payload",
            now.alias("sent_at"),
            now.alias("arrived_at"),
            *payloads.drop("payload").columns,
        )

    def _is_after_start(
        self, spark: SparkSession, start: str, checkpoint: str
    ) -> Column:
        checkpoint_dir = Location(spark, checkpoint)
        skip_backlog = start == LATEST and not (checkpoint_dir / "offsets").exists()
        start_offsets = (checkpoint_dir / "start.json").remember(
            lambda: self._ends(spark)[1] if skip_backlog else []
        )
        if not start_offsets:
            return F.lit(True)
        last_arrival = from_epoch_micros(
            F.lit(max(entry["last_arrival"] for entry in start_offsets))
        )
        # The timestamp predicate is pushed down to the scan to prune the backlog's row groups.
        return (F.col("arrived_at") >= last_arrival) & (
            (F.col("arrived_at") > last_arrival)
            | (F.col("log_offset") >= _next_offset(start_offsets))
        )

    def _ends(self, spark: SparkSession) -> tuple[int, EndOffsets]:
        """Return the latest delivery ID and the end offsets of all partitions.

        The offsets come from that delivery's metadata. Messages are scanned only if files were added externally since.
        """
        entries = [
            entry
            for entry in Location(spark, self.path).children()
            if not entry.is_hidden
        ]
        ids = {
            entry: int(match[1])
            for entry in entries
            if (match := re.match(r"delivery-(\d+)-", entry.name))
        }
        latest = max(ids, key=ids.get, default=None)
        if latest and all(
            entry in ids or entry.modified_millis < latest.modified_millis
            for entry in entries
        ):
            return ids[latest], json.loads(
                (Location(spark, latest.path) / ENDS_FILE).read()
            )
        return ids.get(latest, 0), _get_end_offsets(self.read(spark)) if entries else []

    def _create(self, spark: SparkSession) -> None:
        location = Location(spark, self.path)
        if not location.exists():
            location.make_folder()


Topic = KafkaTopic | FolderTopic


def lookup_by_partition(values: Mapping[int, int]) -> Column:
    """Look up the value for a message's partition, returning null if there is none."""
    lookup = build_lookup(
        {str(partition): value for partition, value in values.items()}, "bigint"
    )
    return lookup(F.col("partition_no").cast("string"))


def _next_offset(end_offsets: EndOffsets) -> Column:
    return F.zeroifnull(
        lookup_by_partition(
            {end["partition_no"]: end["next_offset"] for end in end_offsets}
        )
    )


def _get_end_offsets(messages: DataFrame) -> EndOffsets:
    end_offsets = messages.groupBy("partition_no").agg(
        (F.max("log_offset") + 1).alias("next_offset"),
        epoch_micros(F.max("arrived_at")).alias("last_arrival"),
    )
    return [row.asDict() for row in end_offsets.collect()]


def open_topic(address: str) -> Topic:
    """Return the topic at ``address``, either ``kafka://host:port[,host:port]/name`` or a folder path."""
    parts = urlsplit(address)
    if parts.scheme == "kafka":
        return KafkaTopic(parts.netloc, parts.path.strip("/") or DEFAULT_TOPIC)
    return FolderTopic(address)
