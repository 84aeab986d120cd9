"""A streaming source that rate-limits a folder topic by offset, like Kafka's ``maxOffsetsPerTrigger``.

Spark's file source can only limit a batch to whole files, and one file may hold an entire backlog. This
source's position is the next offset of each partition, which Spark stores in the checkpoint. A batch has
one offset range per partition that it advances, and :func:`in_ranges` fetches the matching messages.
"""

import json
import sys
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from heapq import merge

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from shelfpulse.operators.series import aggregate_preceding, total
from shelfpulse.sources.topics import lookup_by_partition
from shelfpulse.storage.files import Location

# Pickle by value: the process that runs a streaming source cannot see the files shipped to executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate number of index entries in a full batch. Batch boundaries always align with index entries.
INDEX_ENTRIES_PER_BATCH = 32
_MIN_OFFSET = -(2**63)

PartitionOffsets = dict[str, int]
OffsetIndex = Mapping[str, Sequence[Sequence[int]]]
"""Ascending end offsets per partition, each paired with the message count since the previous entry."""


def stream_ranges(messages: DataFrame, limit: int, checkpoint: str) -> DataFrame | None:
    """Stream the offset ranges not yet recorded in ``checkpoint``, with at most ``limit`` messages per batch.

    Return ``None`` if there are no messages and no checkpointed offsets. Rows that share an offset are
    duplicates of one archived message and always land in the same batch.
    """
    spark = messages.sparkSession
    position = _read_checkpoint_offsets(spark, checkpoint)
    next_offsets = lookup_by_partition(
        {int(partition): offset for partition, offset in position.items()}
    )
    index = build_offset_index(
        messages.where(F.coalesce(F.col("log_offset") >= next_offsets, F.lit(True))),
        limit,
    )
    if not (index or position):
        return None
    spark.dataSource.register(OffsetRanges)
    return spark.readStream.load(
        format=OffsetRanges.name(), pace=json.dumps([position, index, limit])
    )


def in_ranges(messages: DataFrame, ranges: Sequence[Row]) -> DataFrame:
    """Filter messages to one batch's offset ranges. The overall bounds are pushed down to prune row groups."""
    if not ranges:
        return messages.limit(0)
    starts, ends = (
        {row.partition_no: row[bound] for row in ranges} for bound in ("start", "end")
    )
    offset = F.col("log_offset")
    in_bounds = (offset >= min(starts.values())) & (offset < max(ends.values()))
    return messages.where(
        in_bounds
        & (offset >= lookup_by_partition(starts))
        & (offset < lookup_by_partition(ends))
    )


def build_offset_index(messages: DataFrame, limit: int) -> OffsetIndex:
    """Build a sparse index of the offsets, which have gaps wherever messages were lost.

    Messages are counted per offset bucket, and sparse buckets are merged. The index therefore has about
    ``INDEX_ENTRIES_PER_BATCH`` entries per pending batch, plus one per partition.
    """
    width = max(1, limit // INDEX_ENTRIES_PER_BATCH)
    buckets = messages.groupBy(
        "partition_no", F.expr(f"log_offset - pmod(log_offset, {width:d}) AS stretch")
    ).agg(F.count("*").alias("messages"), (F.max("log_offset") + 1).alias("end"))
    blocks = [F.shiftright(F.expr(f"stretch div {width:d}"), 18)]
    rows = (
        aggregate_preceding(
            buckets,
            ["partition_no"],
            "stretch",
            blocks,
            earlier=total(F.col("messages")),
        )
        .groupBy("partition_no", F.expr(f"earlier div {width:d}"))
        .agg(F.max("end").alias("end"), F.sum("messages").alias("messages"))
        .collect()
    )
    index = defaultdict(list)
    for row in sorted(rows):
        index[str(row.partition_no)].append((row.end, row.messages))
    return index


def get_batch_end_offsets(
    position: PartitionOffsets, index: OffsetIndex, limit: int
) -> PartitionOffsets:
    """Return the end offsets of the batch that starts at ``position``.

    All partitions advance proportionally, so that none falls behind the watermark set by the others.
    """

    def iter_pending_entries(partition: str) -> Iterator[tuple[float, str, int, int]]:
        entries = index[partition]
        first_pending = bisect_right(
            entries, position.get(partition, _MIN_OFFSET), key=lambda entry: entry[0]
        )
        return (
            (i / len(entries), partition, *entries[i])
            for i in range(first_pending, len(entries))
        )

    end_offsets, batch_size = dict(position), 0
    for _, partition, end, message_count in merge(*map(iter_pending_entries, index)):
        if batch_size and batch_size + message_count > limit:
            break
        end_offsets[partition] = end
        batch_size += message_count
    return end_offsets


class OffsetRanges(DataSource):
    """The data source used by :func:`stream_ranges`."""

    def schema(self) -> str:
        return "partition_no int, start bigint, end bigint"

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return _OffsetRangeReader(*json.loads(self.options["pace"]))


class _OffsetRangeReader(DataSourceStreamReader):
    """A stream reader whose latest offset is one batch past the last batch that Spark planned."""

    def __init__(self, position: PartitionOffsets, index: OffsetIndex, limit: int):
        self._planned = position
        self._marks = index
        self._limit = limit

    def initialOffset(self) -> PartitionOffsets:
        return {}

    def latestOffset(self) -> PartitionOffsets:
        return get_batch_end_offsets(self._planned, self._marks, self._limit)

    def partitions(
        self, start: PartitionOffsets, end: PartitionOffsets
    ) -> list[InputPartition]:
        self._planned = end
        ranges = [
            (int(partition), start.get(partition, _MIN_OFFSET), upper)
            for partition, upper in end.items()
        ]
        return [
            InputPartition(
                [
                    (partition, lower, upper)
                    for partition, lower, upper in ranges
                    if lower < upper
                ]
            )
        ]

    def read(self, partition: InputPartition) -> Iterator[tuple[int, int, int]]:
        return iter(partition.value)


def _read_checkpoint_offsets(spark: SparkSession, checkpoint: str) -> PartitionOffsets:
    """Read the last planned batch's end offsets from the final line of its entry in Spark's offset log."""
    offset_log = Location(spark, checkpoint) / "offsets"
    batch_ids = [
        int(entry.name) for entry in offset_log.children() if entry.name.isdigit()
    ]
    return (
        json.loads((offset_log / str(max(batch_ids))).read().splitlines()[-1])
        if batch_ids
        else {}
    )
