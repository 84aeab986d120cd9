"""DuckDB reference queries for the reports in :mod:`shelfpulse.plans.sentiment_streams`."""

from shelfpulse.plans.common_sql import (
    REVIEWS,
    SCORED,
    STREAM_WORDS,
    color,
    in_time,
    label,
    statement,
    windowed,
)

_SCORE_AGGREGATES = "count(*) AS reviews, avg(sentiment) AS avg_sentiment"
_WINDOWED = windowed("scored", 3)
_BOOK_MEANS = f"means AS (SELECT book, window_start, {_SCORE_AGGREGATES} FROM {_WINDOWED} WHERE book IS NOT NULL GROUP BY ALL)"

BOOK_SENTIMENT_STREAM = statement(
    REVIEWS,
    SCORED,
    f"SELECT window_start, window_end, book, avg(sentiment) AS avg_sentiment FROM {_WINDOWED} GROUP BY ALL",
)

SENTIMENT_JOB_TO_DASHBOARD = statement(
    REVIEWS,
    SCORED,
    in_time("scored", 3, 5),
    f"""
    means AS (
        SELECT book, window_start, {_SCORE_AGGREGATES} FROM in_time WHERE book IS NOT NULL
        GROUP BY ALL HAVING max(slot) IN (SELECT DISTINCT slot FROM in_time ORDER BY slot DESC LIMIT 12))""",
    f"""
    SELECT book, window_start, avg_sentiment,
           CASE WHEN is_latest THEN {label("avg_sentiment")} END AS sentiment_label,
           CASE WHEN is_latest THEN {color("avg_sentiment")} END AS color
    FROM (SELECT *, window_start = max(window_start) OVER () AS is_latest FROM means)
    UNION ALL
    SELECT 'No Data', make_timestamp(epoch_us(now())), 0, NULL, NULL WHERE NOT EXISTS (FROM means)""",
)

BOOK_SENTIMENT_LATE_DROP_STREAM = statement(
    REVIEWS,
    SCORED,
    in_time("scored", 3, 5),
    f"SELECT window_start, book, {_SCORE_AGGREGATES} FROM in_time GROUP BY ALL",
)

CATEGORY_SENTIMENT_STREAM = statement(
    REVIEWS,
    SCORED,
    """
    shelves AS (
        SELECT DISTINCT ON (title) title AS book, category AS shelf FROM review_rows
        WHERE category <> '' GROUP BY title, category ORDER BY count(*) DESC, category)""",
    f"""
    SELECT window_start, coalesce(shelf, 'unknown') AS category, {_SCORE_AGGREGATES}
    FROM {_WINDOWED} LEFT JOIN shelves USING (book) GROUP BY ALL""",
)

LIVE_SENTIMENT_BOARD_STREAM = statement(
    REVIEWS,
    SCORED,
    _BOOK_MEANS,
    f"""
    SELECT book, window_start, avg_sentiment,
           {label("avg_sentiment")} AS sentiment_label, {color("avg_sentiment")} AS color
    FROM means WHERE window_start = (SELECT max(window_start) FROM means)""",
)

BOOK_RUNNING_SENTIMENT_STREAM = statement(
    REVIEWS,
    SCORED,
    f"""
    SELECT book, {_SCORE_AGGREGATES}, max(sent_at) AS last_sent_at,
           last(sentiment ORDER BY sent_at, message_id)::FLOAT AS last_sentiment
    FROM scored WHERE book IS NOT NULL GROUP BY book""",
)

BOOK_REVIEW_BURSTS_STREAM = statement(
    REVIEWS,
    SCORED,
    """
    pauses AS (
        SELECT *, sent_at - lag(sent_at) OVER (PARTITION BY book ORDER BY sent_at) AS pause
        FROM scored WHERE book IS NOT NULL),
    numbered AS (
        SELECT *, count(*) FILTER (pause > INTERVAL 3 MINUTE) OVER (PARTITION BY book ORDER BY sent_at) AS burst
        FROM pauses)""",
    f"""
    SELECT book, min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at, {_SCORE_AGGREGATES}
    FROM numbered GROUP BY book, burst""",
)

EXPORT_CHECKPOINT_STATE = statement(
    REVIEWS,
    STREAM_WORDS,
    SCORED,
    f"""
    SELECT 'trends' AS job, window_start, window_end, word AS name, count(*) AS total, NULL::DOUBLE AS avg_sentiment
    FROM {windowed("words", 2)} WHERE window_end > (SELECT max(sent_at) FROM words) - INTERVAL 3 MINUTE GROUP BY ALL
    UNION ALL
    SELECT 'sentiment', window_start, window_end, book, {_SCORE_AGGREGATES}
    FROM {_WINDOWED} WHERE window_end > (SELECT max(sent_at) FROM scored) - INTERVAL 5 MINUTE GROUP BY ALL""",
)
