"""DuckDB reference queries for the reports in :mod:`shelfpulse.plans.trend_streams`."""

from shelfpulse.plans.common_sql import (
    REVIEWS,
    SHOWN_WORDS,
    STREAM_WORDS,
    in_time,
    is_word,
    statement,
    windowed,
)

_COUNTS = "SELECT window_start, window_end, word, count(*) AS word_count"
_WINDOWED = windowed("words", 2)

WORD_TRENDS_STREAM = statement(
    REVIEWS, STREAM_WORDS, f"{_COUNTS} FROM {_WINDOWED} GROUP BY ALL"
)

TREND_JOB_TO_DASHBOARD = statement(
    REVIEWS,
    STREAM_WORDS,
    in_time("words", 2, 3),
    """
    last_batch AS (
        SELECT word, count(*) AS word_count, window_start, window_end FROM in_time
        GROUP BY ALL HAVING max(slot) = (SELECT max(slot) FROM in_time))""",
    f"""
    SELECT (row_number() OVER (ORDER BY word_count DESC, word, window_start))::INT AS place, *, place <= 10 AS in_top_10
    FROM last_batch WHERE {is_word("word")} QUALIFY place <= 100""",
)

WORD_TRENDS_LATE_DROP_STREAM = statement(
    REVIEWS,
    STREAM_WORDS,
    in_time("words", 2, 3),
    f"{_COUNTS} FROM in_time GROUP BY ALL",
)

WORD_TREND_REVISIONS_STREAM = statement(
    REVIEWS,
    STREAM_WORDS,
    f"""
    SELECT slot AS batch_start, window_start, word,
           (sum(count(*)) OVER (PARTITION BY window_start, word ORDER BY slot))::BIGINT AS word_count
    FROM {_WINDOWED} GROUP BY slot, window_start, word""",
)

CLOSED_WORD_WINDOWS_STREAM = statement(
    REVIEWS,
    STREAM_WORDS,
    f"""
    {_COUNTS} FROM {_WINDOWED}
    WHERE window_end <= (SELECT max(sent_at) FROM words) - INTERVAL 3 MINUTE GROUP BY ALL""",
)

START_FROM_LATEST_STREAM = statement(
    REVIEWS,
    STREAM_WORDS,
    f"""
    {_COUNTS} FROM {_WINDOWED}
    WHERE arrived_at >= (SELECT max(arrived_at) FROM reviews) - INTERVAL 60 MINUTE GROUP BY ALL""",
)

LIVE_TOP_WORDS_STREAM = statement(
    REVIEWS,
    SHOWN_WORDS,
    f"counts AS ({_COUNTS} FROM {_WINDOWED} GROUP BY ALL)",
    """
    peaks AS (
        SELECT DISTINCT ON (word) word, word_count, window_start FROM counts
        WHERE window_start > (SELECT max(window_start) FROM counts) - INTERVAL 5 MINUTE
        ORDER BY word_count DESC, window_start DESC)""",
    """
    SELECT (row_number() OVER (ORDER BY word_count DESC, word))::INT AS place, *
    FROM peaks QUALIFY place <= 100""",
)

NEW_WORDS_STREAM = statement(
    REVIEWS,
    SHOWN_WORDS,
    """
    SELECT DISTINCT ON (word) word, sent_at AS first_sent_at, message_id, book
    FROM words ORDER BY sent_at, message_id""",
)
