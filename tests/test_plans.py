"""Tests for the reports' physical plans: predicate pushdown, column pruning and avoiding unnecessary work."""

import pytest
from pyspark.sql import Row

from shelfpulse.operators.ranking import limit_by_id
from shelfpulse.plans.catalog import all_reports
from shelfpulse.sources.offset_ranges import in_ranges
from shelfpulse.sources.result_folders import TRENDS
from shelfpulse.sources.tables import Tables
from tests.support import get_physical_plan

REPORTS = all_reports()
SINGLE_TEXT_SCAN_REPORTS = [
    "approx_heavy_words",
    "approx_sentiment_quantiles",
    "book_sentiment_windows",
    "forecast_word_counts",
    "lexicon_gaps",
    "score_reviews",
    "score_reviews_with_modifiers",
    "top_word_streaks",
    "trending_phrases",
    "word_window_counts",
]


@pytest.mark.parametrize("name", SINGLE_TEXT_SCAN_REPORTS)
def test_text_is_decoded_and_tokenized_once_in_jvm(spark, small_dir, name):
    plan = get_physical_plan(REPORTS[name](spark, small_dir))
    assert (plan.count("from_json("), plan.count("split(")) == (1, 1)
    assert not [
        operator
        for operator in ("Python", "Arrow", "Cartesian", "NestedLoop")
        if operator in plan
    ]


def test_top_n_applies_partial_limit_before_shuffle(spark, small_dir):
    assert "row_number(), 10, Partial" in get_physical_plan(
        REPORTS["top_words_per_window"](spark, small_dir)
    )


def test_forecast_pushes_down_time_filter(spark, small_dir):
    assert "GreaterThanOrEqual(sent_at" in get_physical_plan(
        REPORTS["forecast_word_counts"](spark, small_dir)
    )


def test_monthly_top_words_prunes_unused_columns(spark, small_dir):
    assert "title" not in get_physical_plan(
        REPORTS["monthly_top_words"](spark, small_dir)
    )


def test_dashboard_pushes_down_latest_files_filter(spark, small_dir):
    assert "In(file_id" in get_physical_plan(
        Tables(spark, small_dir).result_files(TRENDS).newest(5).rows
    )


def test_limit_by_id_pushes_down_filter_without_shuffle(spark, small_dir):
    plan = get_physical_plan(
        limit_by_id(Tables(spark, small_dir).read("review_rows"), "row_id", 50)
    )
    assert "LessThanOrEqual(row_id" in plan and "Exchange" not in plan


def test_offset_range_filter_does_not_shuffle_payloads(spark, small_dir):
    offset_ranges = [
        Row(partition_no=0, start=10, end=20),
        Row(partition_no=1, start=5, end=15),
    ]
    plan = get_physical_plan(
        in_ranges(Tables(spark, small_dir).read("review_messages"), offset_ranges)
    )
    assert (
        "payload" in plan
        and "partitioning(" not in plan
        and "LessThan(log_offset,20)" in plan
    )
