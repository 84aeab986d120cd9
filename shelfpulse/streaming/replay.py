"""Replay a retained topic through the streaming jobs in controlled batches.

Use this to reproduce the jobs' results, or evaluate a different watermark, with messages in their
original arrival order.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfpulse.functions.times import MINUTE, period_start_micros
from shelfpulse.sources.topics import FolderTopic
from shelfpulse.storage.files import Location
from shelfpulse.storage.parquet import SUCCESS_MARKER, write_with_success_marker
from shelfpulse.streaming.supervision import Supervisor

ARRIVAL_INTERVAL = 10 * MINUTE
MIN_FILE_MESSAGES = 1000

# Trigger interval for replay-driven jobs, which process each delivery as soon as it is published.
NO_DELAY = timedelta(0)


class Replay:
    """Stages messages as numbered deliveries under ``path`` and publishes them to ``topic``.

    A delivery is any number of files, written and read in parallel. It is published with a single
    rename, which must be atomic, as for streaming checkpoints. The topic directory therefore records
    progress, and an interrupted replay resumes where it left off.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Location(spark, path)
        self._delivered = self._folder / "topic"
        self.topic = FolderTopic(self._delivered.path)

    @classmethod
    def in_arrival_order(
        cls, messages: DataFrame, path: str, interval: timedelta = ARRIVAL_INTERVAL
    ) -> "Replay":
        """Create a replay with one delivery per ``arrived_at`` interval, identified by its start in microseconds."""
        replay = cls(messages.sparkSession, path)
        replay.stage(
            messages.withColumn("delivery", period_start_micros("arrived_at", interval))
        )
        return replay

    def is_staged(self) -> bool:
        """Return whether staging has completed, in this run or an earlier one."""
        return self._staged() is not None

    def stage(self, messages: DataFrame) -> None:
        """Write ``messages`` partitioned by the integer ``delivery`` column, unless already staged."""
        if self.is_staged():
            return
        # Target one file per core so that reading a delivery uses all cores, even if a single task wrote it.
        num_messages, num_deliveries = messages.agg(
            F.count("*"), F.approx_count_distinct("delivery")
        ).first()
        num_files = (
            max(num_deliveries, 1)
            * messages.sparkSession.sparkContext.defaultParallelism
        )
        staging_dir = self._folder / f"staged-{len(self._folder.glob('staged-*'))}"
        write_with_success_marker(
            messages,
            staging_dir.path,
            "delivery",
            maxRecordsPerFile=max(num_messages // num_files, MIN_FILE_MESSAGES),
        )

    def pending(self) -> list[int]:
        """Return the sorted IDs of the deliveries not yet published."""
        return _list_delivery_ids(self._staged())

    def delivered(self) -> list[int]:
        """Return the sorted IDs of the deliveries already published to the topic."""
        return _list_delivery_ids(self._delivered)

    def deliver(self, delivery_id: int) -> None:
        """Publish a delivery to the topic. No-op if ``delivery_id`` has no staged messages."""
        delivery_dir = self._staged() / f"delivery={delivery_id}"
        if delivery_dir.exists():
            self._delivered.make_folder()
            delivery_dir.move_to(self._delivered / f"delivery={delivery_id}")

    def feed(self, jobs: Supervisor) -> None:
        """Publish each pending delivery as exactly one micro-batch of the running ``jobs``."""
        jobs.catch_up()
        for delivery_id in self.pending():
            self.deliver(delivery_id)
            jobs.catch_up()

    def _staged(self) -> Location | None:
        markers = self._folder.glob(f"staged-*/{SUCCESS_MARKER}")
        return self._folder / markers[0].split("/")[0] if markers else None


def _list_delivery_ids(directory: Location) -> list[int]:
    return sorted(int(name.split("=")[1]) for name in directory.glob("delivery=*"))
