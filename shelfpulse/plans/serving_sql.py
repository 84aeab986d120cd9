"""DuckDB reference queries for the reports in :mod:`shelfpulse.plans.serving`."""

from shelfpulse.plans.common_sql import color, is_word, label, snap_to_zero, statement

_FILES = """
    finished AS (
        SELECT *, row_number() OVER (PARTITION BY sink ORDER BY modified_at DESC, file_path) AS recency
        FROM sink_files
        WHERE size_bytes > 0 AND ends_with(file_path, '.parquet') AND NOT contains(file_path, '_temporary'))"""

_COUNTS = """
    trend_rows AS (
        SELECT finished.*, time_window.start AS window_start, time_window.end AS window_end,
               coalesce(word, token) AS word, word_count
        FROM trend_updates JOIN finished USING (file_id) WHERE sink = 'trends' AND intact),
    counts AS (
        SELECT DISTINCT ON (window_start, word) *, count(*) OVER (PARTITION BY window_start, word) AS revisions
        FROM trend_rows WHERE window_start IS NOT NULL AND word IS NOT NULL AND word_count IS NOT NULL
        ORDER BY recency, word_count DESC)"""

_POINTS = """
    sentiment_rows AS (
        SELECT finished.*, time_window.start AS window_start, book, avg_sentiment
        FROM sentiment_updates JOIN finished USING (file_id)
        WHERE sink = 'sentiment' AND intact
          AND book IS NOT NULL AND window_start IS NOT NULL AND NOT isnan(avg_sentiment)),
    points AS (
        SELECT *, row_number() OVER (PARTITION BY book ORDER BY window_start) AS point_no
        FROM (SELECT DISTINCT ON (window_start, book) * FROM sentiment_rows ORDER BY recency, avg_sentiment DESC))"""

_LABEL = label("avg_sentiment")
_COLOR = color("avg_sentiment")

TREND_DASHBOARD_REFRESH = statement(
    _FILES,
    _COUNTS,
    f"""
    SELECT (row_number() OVER (ORDER BY word_count DESC NULLS LAST, word,
                                        window_start NULLS LAST, window_end NULLS LAST))::INT AS place,
           word, word_count, window_start, window_end, place <= 10 AS in_top_10
    FROM trend_rows WHERE recency <= 5 AND {is_word("word")} QUALIFY place <= 100""",
)

SENTIMENT_DASHBOARD_REFRESH = statement(
    _FILES,
    _POINTS,
    """
    loaded AS (
        SELECT *, window_start = max(window_start) OVER () AS is_latest FROM sentiment_rows WHERE recency <= 50)""",
    f"""
    SELECT book, window_start, avg_sentiment,
           CASE WHEN is_latest THEN {_LABEL} END AS sentiment_label, CASE WHEN is_latest THEN {_COLOR} END AS color
    FROM loaded
    UNION ALL
    SELECT 'No Data', make_timestamp(epoch_us(now())), 0, NULL, NULL WHERE NOT EXISTS (FROM loaded)""",
)

DISCOVER_SINK_FILES = statement(
    _FILES,
    """
    SELECT file_id, sink,
           CASE WHEN NOT ends_with(file_path, '.parquet') THEN 'not_parquet'
                WHEN contains(file_path, '_temporary') THEN 'unfinished'
                WHEN size_bytes <= 0 THEN 'empty' WHEN NOT intact THEN 'damaged' ELSE 'usable' END AS status,
           recency,
           status = 'usable'
           AND recency <= CASE sink WHEN 'trends' THEN 5 WHEN 'sentiment' THEN 50 ELSE 0 END AS is_read
    FROM sink_files LEFT JOIN (SELECT file_id, recency FROM finished) USING (file_id)""",
)

COMPACT_TREND_SINK = statement(
    _FILES,
    _COUNTS,
    "SELECT window_start, window_start + INTERVAL 2 MINUTE AS window_end, word, word_count, revisions FROM counts",
)

UPSERT_SENTIMENT_TABLE = statement(
    _FILES,
    _POINTS,
    "SELECT window_start, book, avg_sentiment, file_id, modified_at AS updated_at FROM points",
)

SUPERSEDED_SINK_FILES = statement(
    _FILES,
    _COUNTS,
    """
    SELECT *, current_keys = 0 AS removable
    FROM (SELECT file_id,
                 (SELECT count(*) FROM trend_updates WHERE file_id = finished.file_id) AS stored_rows,
                 (SELECT count(*) FROM counts WHERE file_id = finished.file_id) AS current_keys
          FROM finished WHERE sink = 'trends' AND intact)""",
)

TOP_DISTINCT_WORDS = statement(
    _FILES,
    _COUNTS,
    f"""
    peaks AS (
        SELECT DISTINCT ON (word) word, word_count AS peak_count, window_start
        FROM counts WHERE {is_word("word")} ORDER BY word_count DESC, window_start)""",
    "SELECT (row_number() OVER (ORDER BY peak_count DESC, word))::INT AS place, * FROM peaks QUALIFY place <= 10",
)

RECENT_TOP_WORDS = statement(
    _FILES,
    _COUNTS,
    f"""
    SELECT (row_number() OVER (ORDER BY word_count DESC, word, window_start))::INT AS place,
           word, window_start, word_count
    FROM counts
    WHERE window_start > (SELECT max(window_start) FROM counts) - INTERVAL 5 MINUTE AND {is_word("word")}
    QUALIFY place <= 100""",
)

SENTIMENT_TIMELINE = statement(
    _FILES,
    _POINTS,
    """
    SELECT book, window_start, avg_sentiment, point_no, avg_sentiment - lag(avg_sentiment) OVER series AS delta,
           coalesce(window_start - lag(window_start) OVER series > INTERVAL 1 MINUTE, false) AS after_gap
    FROM points WINDOW series AS (PARTITION BY book ORDER BY window_start)""",
)

# Round half away from zero; DuckDB's printf would round half to even.
LATEST_SENTIMENT_PER_BOOK = statement(
    _FILES,
    _POINTS,
    f"""
    SELECT DISTINCT ON (book) book, window_start, avg_sentiment,
           window_start = max(window_start) OVER () AS is_latest,
           if(signbit(avg_sentiment), '-', '') || abs(avg_sentiment)::VARCHAR::DECIMAL(9, 2) AS score_text,
           {_LABEL} AS sentiment_label, {_COLOR} AS color
    FROM points ORDER BY window_start DESC""",
)

SENTIMENT_LABEL_MIX = statement(
    _FILES,
    _POINTS,
    f"""
    SELECT window_start, count(*) AS books,
           count(*) FILTER (caption = 'Very Positive') AS very_positive,
           count(*) FILTER (caption = 'Positive') AS positive,
           count(*) FILTER (caption = 'Neutral') AS neutral,
           count(*) FILTER (caption = 'Negative') AS negative,
           count(*) FILTER (caption = 'Very Negative') AS very_negative
    FROM (SELECT window_start, ({_LABEL})[3:] AS caption FROM points) GROUP BY window_start""",
)

SENTIMENT_LABEL_CHANGES = statement(
    _FILES,
    _POINTS,
    f"""
    runs AS (
        SELECT book, window_start, {_LABEL} AS sentiment_label,
               point_no - row_number() OVER (PARTITION BY book, sentiment_label ORDER BY window_start) AS run
        FROM points)""",
    """
    SELECT book, sentiment_label, min(window_start) AS valid_from,
           lead(min(window_start)) OVER (PARTITION BY book ORDER BY min(window_start)) AS valid_to,
           count(*) AS windows
    FROM runs GROUP BY book, sentiment_label, run""",
)

SMOOTHED_BOOK_SENTIMENT = statement(
    _FILES,
    _POINTS,
    """
    series AS (
        SELECT book, window_start, avg_sentiment, point_no, avg_sentiment AS level FROM points WHERE point_no = 1
        UNION ALL
        SELECT next.book, next.window_start, next.avg_sentiment, next.point_no, 0.3 * next.avg_sentiment + 0.7 * level
        FROM series JOIN points AS next ON next.book = series.book AND next.point_no = series.point_no + 1)""",
    f"SELECT book, window_start, avg_sentiment, {snap_to_zero('level')} AS smoothed FROM series",
)

AUDIT_TREND_WINDOWS = statement(
    _FILES,
    _COUNTS,
    """
    histories AS (
        SELECT window_start, word, min(modified_at) AS oldest, max(modified_at) AS newest, max(word_count) AS peak
        FROM trend_rows WHERE word_count IS NOT NULL GROUP BY ALL)""",
    """
    SELECT window_start, min(oldest) AS first_written, max(newest) AS last_written, count(*) AS words,
           sum(word_count)::BIGINT AS current_total, count(*) FILTER (peak > word_count) AS fallen_words,
           sum(peak - word_count)::BIGINT AS shortfall, fallen_words > 0 AS needs_backfill
    FROM counts JOIN histories USING (window_start, word) GROUP BY window_start""",
)
