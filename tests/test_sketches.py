"""Tests comparing sketch-based approximations with exact results."""

import math

import pytest

from shelfpulse.operators import sketches
from shelfpulse.plans import scores, trend_streams, words
from shelfpulse.plans.common_sql import (
    REVIEWS,
    SCORED,
    SHOWN_WORDS,
    STREAM_WORDS,
    statement,
    windowed,
)
from tests.support import collect_sorted_rows, run_sql


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def tables_dir(request):
    return request.getfixturevalue(request.param)


def exact_rows(tables_dir, *sql_parts):
    return sorted(
        tuple(row.values())
        for row in run_sql(tables_dir, statement(REVIEWS, *sql_parts)).to_pylist()
    )


def near(count):
    return pytest.approx(count, rel=0.03, abs=1)


def test_window_cardinalities(spark, tables_dir):
    select_list = "window_start, count(*) AS a, count(DISTINCT word) AS b, count(DISTINCT book) AS c"
    exact = exact_rows(
        tables_dir,
        STREAM_WORDS,
        f"SELECT {select_list} FROM {windowed('words', 2)} GROUP BY ALL",
    )
    assert collect_sorted_rows(
        trend_streams.approx_window_cardinality_stream(spark, tables_dir)
    ) == [
        (start, occurrences, near(distinct_words), near(distinct_books))
        for start, occurrences, distinct_words, distinct_books in exact
    ]


def test_vocabulary_rollup(spark, tables_dir):
    exact = exact_rows(
        tables_dir,
        STREAM_WORDS,
        """
        SELECT grain, date_trunc(grain, sent_at) AS period_start, count(*) AS a, count(DISTINCT word) AS b
        FROM (SELECT *, unnest(['minute', 'hour', 'day']) AS grain FROM words) GROUP BY ALL""",
    )
    assert collect_sorted_rows(words.approx_vocabulary_rollup(spark, tables_dir)) == [
        (*row[:3], near(row[3])) for row in exact
    ]


def assert_heavy_hitters(rows, exact_counts, total_words):
    estimates = {row.word: row.estimated_count for row in rows}
    assert len(estimates) == len(rows) and {row.total_words for row in rows} == {
        total_words
    }
    assert estimates.keys() >= {
        word for word, count in exact_counts.items() if count >= 0.002 * total_words
    }
    for word, estimate in estimates.items():
        assert exact_counts[word] >= 0.001 * total_words
        assert abs(estimate - exact_counts[word]) <= math.ceil(0.00025 * total_words)


def test_heavy_hitters(spark, tables_dir):
    exact_counts = dict(
        exact_rows(
            tables_dir, SHOWN_WORDS, "SELECT word, count(*) FROM words GROUP BY word"
        )
    )
    assert_heavy_hitters(
        words.approx_heavy_words(spark, tables_dir).collect(),
        exact_counts,
        sum(exact_counts.values()),
    )


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    review_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 300 = 1 THEN 'warm' ELSE concat('w', id) END AS review"
    rows = sketches.find_heavy_hitters(
        spark.range(600_000).selectExpr(review_expr), []
    ).collect()
    assert_heavy_hitters(rows, {"hot": 200_000, "warm": 2000}, 600_000)


def test_sentiment_quantiles(spark, tables_dir):
    scores_sql = "SELECT book, list(sentiment ORDER BY sentiment) FROM scored WHERE book IS NOT NULL GROUP BY book"
    exact = exact_rows(tables_dir, SCORED, scores_sql)
    estimated = collect_sorted_rows(
        scores.approx_sentiment_quantiles(spark, tables_dir)
    )
    assert [row[:2] for row in estimated] == [
        (book, len(values)) for book, values in exact
    ]
    for (_, count, *quantiles), (_, values) in zip(estimated, exact):
        for probability, quantile in zip((0.1, 0.5, 0.9), quantiles):
            min_rank = math.floor((probability - 0.01) * count)
            max_rank = math.ceil((probability + 0.01) * count)
            assert quantile in values[max(min_rank - 1, 0) : max_rank]
