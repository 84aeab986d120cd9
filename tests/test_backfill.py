"""Tests that a backfill overwrites only the partitions in the requested time range."""

from datetime import timedelta

from shelfpulse.jobs import backfill
from shelfpulse.jobs.backfill import TimeRange
from tests.support import (
    LEXICON,
    STOP_WORDS,
    FakeBroker,
    at,
    payload,
    collect_sorted_rows,
)


def test_hourly_backfill_completes_last_window_and_leaves_next_hour_unchanged(
    spark, tmp_path
):
    broker = FakeBroker(tmp_path / "topic")
    table_path = f"{tmp_path}/table"
    broker.send(
        (at(59, 30), payload("sand")),
        (at(60, 30), payload("sand")),
        (at(60, 30), payload("sand")),
    )
    backfill.rebuild_word_trends(broker.topic.read(spark), STOP_WORDS, table_path)
    broker.send((at(60, 40), payload("sand")))
    backfill.rebuild_word_trends(
        broker.topic.read(spark), STOP_WORDS, table_path, TimeRange(at(10), at(20))
    )

    assert collect_sorted_rows(
        backfill.read_word_trends(spark, table_path),
        "window_hour",
        "window_start",
        "word_count",
    ) == [
        (at(0), at(58), 1),
        (at(0), at(59), 3),
        (at(60), at(60), 1),
    ]


def test_daily_backfill_leaves_other_days_unchanged(spark, tmp_path):
    broker = FakeBroker(tmp_path / "topic")
    table_path = f"{tmp_path}/table"
    today, tomorrow = at(0), at(0) + timedelta(days=1)
    broker.send((today, payload("great")), (tomorrow, payload("great")))
    backfill.rebuild_sentiment_rollup(broker.topic.read(spark), LEXICON, table_path)
    broker.send((today, payload("awful")), (tomorrow, payload("awful")))
    backfill.rebuild_sentiment_rollup(
        broker.topic.read(spark), LEXICON, table_path, TimeRange(start=tomorrow)
    )

    daily_df = backfill.read_sentiment_rollup(spark, table_path).where("grain = 'day'")
    assert collect_sorted_rows(daily_df, "day", "reviews", "avg_sentiment") == [
        (today.date(), 1, 1.0),
        (tomorrow.date(), 2, 0.0),
    ]
