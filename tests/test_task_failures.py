"""Tests for tasks that are retried after failing mid-execution, as on executor loss."""

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from shelfpulse.operators.lookup import LookupTable
from shelfpulse.operators.ranking import add_row_numbers
from shelfpulse.plans.trend_streams_sql import WORD_TRENDS_STREAM
from shelfpulse.sources.tables import Tables
from shelfpulse.sources.topics import FolderTopic
from shelfpulse.streaming import trends
from shelfpulse.streaming.runner import Deployment, start_change_log
from tests.support import assert_same_rows, collect_sorted_rows, run_sql


def fail_first_attempt(df):
    """Pass rows through unchanged, failing each task's first attempt after it emits its rows."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    return df.mapInArrow(yield_then_fail, df.schema)


@pytest.fixture
def ids(spark):
    return fail_first_attempt(spark.range(300, numPartitions=3))


def test_messages_are_published_and_counted_once(spark, ids, tmp_path):
    topic = FolderTopic(str(tmp_path))
    assert (
        topic.publish(
            ids.select(F.col("id").cast("string").cast("binary").alias("payload"))
        )
        == 300
    )
    messages = topic.read(spark).collect()
    assert sorted(int(message.payload) for message in messages) == list(range(300))
    assert len({message.message_id for message in messages}) == 300


def test_row_numbers_and_row_counts_stay_exact(ids):
    assert collect_sorted_rows(add_row_numbers(ids, ["id"], "number")) == [
        (i, i + 1) for i in range(300)
    ]
    assert LookupTable(ids, ["id"]).rows == 300


def test_state_is_not_updated_twice(spark, small_dir, tmp_path):
    tables = Tables(spark, small_dir)
    deployment = Deployment.under(str(tmp_path), trigger=None)
    counts_df = trends.windowed_word_counts(
        fail_first_attempt(tables.message_stream()), tables.stop_words().stream, None
    )
    start_change_log(fail_first_attempt(counts_df), deployment).awaitTermination()
    actual_df = trends.read_word_trends(spark, deployment.output)
    assert_same_rows(actual_df.toArrow(), run_sql(small_dir, WORD_TRENDS_STREAM))
