"""Tests for topic reads and writes. No broker is running, so Kafka coverage stops at the connector boundary."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from shelfpulse import schemas
from shelfpulse.functions.times import ntz_to_timestamp
from shelfpulse.jobs import publish
from shelfpulse.plans.publishing import publish_with_live_progress
from shelfpulse.sources.tables import Tables
from shelfpulse.sources.topics import (
    DELIVERY_RETRIES,
    LATEST,
    FolderTopic,
    KafkaTopic,
    open_topic,
)
from shelfpulse.storage.files import Location
from shelfpulse.storage.parquet import create_local_df
from tests.support import FakeBroker, at, collect_sorted_rows, write_tables


def payloads(spark, count):
    return spark.range(count, numPartitions=5).select(
        F.col("id").cast("string").cast("binary").alias("payload")
    )


def fail_deliveries(monkeypatch, num_failures):
    original_move = Location.move_to
    failures = iter(range(num_failures))

    def flaky_move(self, target):
        if next(failures, None) is not None:
            raise OSError("made-up outage")
        original_move(self, target)

    monkeypatch.setattr(Location, "move_to", flaky_move)


def test_offsets_are_contiguous_across_deliveries(spark, tmp_path):
    topic = FolderTopic(str(tmp_path))
    assert [topic.publish(payloads(spark, count)) for count in (20, 0, 11)] == [
        20,
        0,
        11,
    ]

    messages = topic.read(spark).collect()
    assert len({message.message_id for message in messages}) == 31
    for partition in range(5):
        offsets = sorted(
            message.log_offset
            for message in messages
            if message.partition_no == partition
        )
        assert offsets == list(range(len(offsets))) != []


def test_publish_does_not_read_existing_messages(spark, tmp_path):
    topic = FolderTopic(str(tmp_path))
    topic.publish(payloads(spark, 10))
    original_files = {file: file.read_bytes() for file in tmp_path.rglob("*.parquet")}
    for file in original_files:
        file.write_bytes(b"made-up damage")
    topic.publish(payloads(spark, 5))
    for file, content in original_files.items():
        file.write_bytes(content)
    assert collect_sorted_rows(topic.read(spark), "partition_no", "log_offset") == [
        divmod(i, 3) for i in range(15)
    ]


def test_offsets_continue_after_externally_written_files(spark, tmp_path):
    broker = FakeBroker(tmp_path)
    broker.topic.publish(payloads(spark, 0))
    broker.send((at(0), b"one"), (at(0), b"two"))
    broker.topic.publish(payloads(spark, 5))
    assert collect_sorted_rows(
        broker.topic.read(spark).where("partition_no = 0"), "log_offset"
    ) == [(0,), (1,), (2,)]


def test_retried_publish_delivers_exactly_once(spark, tmp_path, monkeypatch):
    topic = FolderTopic(str(tmp_path), retry_pause_seconds=0)
    fail_deliveries(monkeypatch, DELIVERY_RETRIES)
    assert topic.publish(payloads(spark, 4)) == topic.read(spark).count() == 4


def test_publish_leaves_no_files_when_retries_are_exhausted(
    spark, tmp_path, monkeypatch
):
    fail_deliveries(monkeypatch, DELIVERY_RETRIES + 1)
    with pytest.raises(OSError, match="outage"):
        FolderTopic(str(tmp_path), retry_pause_seconds=0).publish(payloads(spark, 4))
    assert list(tmp_path.iterdir()) == []


def test_progress_is_reported_after_each_delivery_and_before_the_next(spark, tmp_path):
    export_rows = [
        (7 * i, "Dune", None, None, None, None, None) for i in reversed(range(1001))
    ]
    rows = sorted(
        publish_with_live_progress(
            spark, write_tables(tmp_path, review_rows=export_rows)
        ).collect()
    )
    assert [row[:3] for row in rows] == [(7 * i, "Dune", "nan") for i in range(1001)]
    assert [row[4:7] for row in rows] == [(1, 400, 400)] * 400 + [
        (2, 400, 800)
    ] * 400 + [(3, 201, 1001)] * 201
    assert all(row.sent_at <= row.reported_at for row in rows)
    assert all(
        row.reported_at < next_batch_row.sent_at
        for row, next_batch_row in zip(rows, rows[400:])
    )


def test_progress_can_be_read_while_publishing_pauses(
    spark, small_dir, tmp_path, monkeypatch
):
    export_df = Tables(spark, small_dir).read("review_rows")
    progress_path = f"{tmp_path}/progress"
    snapshots = []

    def capture_progress(_seconds):
        snapshots.append(
            collect_sorted_rows(
                publish.read_progress(spark, progress_path), "total_sent"
            )
        )

    monkeypatch.setattr(publish, "time", SimpleNamespace(sleep=capture_progress))
    assert (
        publish.publish_paced(
            export_df, FolderTopic(f"{tmp_path}/topic"), progress_path
        )
        == export_df.count()
    )
    assert snapshots == [[(200,)], [(200,), (400,)]]


def test_open_topic_parses_uris():
    assert open_topic("kafka://one:9092,two:9092/reviews") == KafkaTopic(
        "one:9092,two:9092", "reviews"
    )
    assert open_topic("kafka://one:9092").name == "book_reviews"
    assert open_topic("hdfs:///topics/reviews") == FolderTopic("hdfs:///topics/reviews")


def test_kafka_options():
    topic = KafkaTopic("one:9092", batch_limit=200)
    assert topic.read_options(LATEST) == {
        "kafka.bootstrap.servers": "one:9092",
        "subscribe": "book_reviews",
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
        "maxOffsetsPerTrigger": "200",
    }
    assert topic.write_options()["kafka.retries"] == "5"


def test_kafka_records_are_converted_to_message_schema(spark):
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp_ntz"
    records_df = create_local_df(spark, [(None, b"{}", "t", 1, 7, at(30))], schema)
    messages_df = KafkaTopic.as_messages(
        records_df.withColumn("timestamp", ntz_to_timestamp("timestamp"))
    )
    assert messages_df.dtypes == create_local_df(spark, [], schemas.MESSAGES).dtypes
    assert collect_sorted_rows(messages_df) == [
        (2**44 + 7, "t", 1, 7, None, b"{}", at(30), at(30))
    ]


def test_kafka_messages_are_keyless_and_carry_extra_columns_as_headers(spark):
    messages_df = create_local_df(spark, [(b"{}", 12)], "payload binary, row_id bigint")
    assert collect_sorted_rows(KafkaTopic.as_records(messages_df)) == [
        (b"{}", [("row_id", b"12")])
    ]
    assert collect_sorted_rows(KafkaTopic.as_records(messages_df.drop("row_id"))) == [
        (b"{}", [])
    ]
