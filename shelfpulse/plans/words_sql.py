"""DuckDB reference queries for the reports in :mod:`shelfpulse.plans.words`."""

from shelfpulse.plans.common_sql import (
    EXPORTED_REVIEWS,
    REVIEWS,
    SHOWN_WORDS,
    STREAM_WORDS,
    statement,
    windowed,
)


def _ranked_counts_cte(source_table: str) -> str:
    return f"""
    counts AS (
        SELECT window_start, word, count(*) AS word_count,
               (sum(count(*)) OVER (PARTITION BY window_start))::BIGINT AS total,
               (row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, word))::INT AS place
        FROM {windowed(source_table, 2)} GROUP BY window_start, word)"""


_PAIRS = """
    postings AS (
        SELECT message_id, word, count(*) OVER (PARTITION BY word) AS messages
        FROM words GROUP BY message_id, word QUALIFY messages >= 5),
    pairs AS (
        SELECT a.word AS word_a, b.word AS word_b, a.messages AS with_a, b.messages AS with_b, count(*) AS together
        FROM postings AS a JOIN postings AS b ON a.message_id = b.message_id AND a.word < b.word
        GROUP BY ALL HAVING together >= 5)"""

WORD_FREQUENCIES = statement(
    REVIEWS,
    STREAM_WORDS,
    """
    SELECT word, count(*) AS occurrences, count(DISTINCT message_id) AS reviews, count(DISTINCT book) AS books,
           count(*) / sum(count(*)) OVER () AS share
    FROM words GROUP BY word""",
)

WORD_WINDOW_COUNTS = statement(
    REVIEWS,
    STREAM_WORDS,
    f"SELECT window_start, window_end, word, count(*) AS word_count FROM {windowed('words', 2)} GROUP BY ALL",
)

WORD_TRENDS_BACKFILL = statement(
    REVIEWS,
    STREAM_WORDS,
    f"""
    SELECT date_trunc('hour', window_start) AS window_hour, window_start, window_end, word, count(*) AS word_count
    FROM {windowed("words", 2)}
    WHERE message_id IN (SELECT min(message_id) FROM review_messages GROUP BY payload, sent_at)
    GROUP BY ALL""",
)

TOP_WORDS_PER_WINDOW = statement(
    REVIEWS,
    SHOWN_WORDS,
    _ranked_counts_cte("words"),
    "SELECT window_start, place, word, word_count, word_count / total AS share FROM counts WHERE place <= 10",
)

RISING_WORDS = statement(
    REVIEWS,
    SHOWN_WORDS,
    _ranked_counts_cte("words"),
    """
    before AS (
        SELECT window_start + INTERVAL 2 MINUTE AS window_start, word, word_count AS earlier, total AS earlier_total
        FROM counts)""",
    """
    SELECT window_start, word, word_count, coalesce(earlier, 0) AS previous_count,
           (word_count / total) / ((previous_count + 1) / earlier_total) AS lift
    FROM counts
    JOIN (SELECT DISTINCT window_start, earlier_total FROM before) USING (window_start)
    LEFT JOIN (SELECT window_start, word, earlier FROM before) USING (window_start, word)
    WHERE word_count >= 5 AND word_count * earlier_total >= 3 * (previous_count + 1) * total""",
)

TOP_WORD_STREAKS = statement(
    REVIEWS,
    SHOWN_WORDS,
    _ranked_counts_cte("words"),
    """
    listed AS (
        SELECT *, window_start - to_minutes(row_number() OVER (PARTITION BY word ORDER BY window_start)) AS streak
        FROM counts WHERE place <= 10)""",
    """
    SELECT word, min(window_start) AS first_start, max(window_start) AS last_start, count(*) AS windows,
           min(place) AS best_place, max(word_count) AS peak_count
    FROM listed GROUP BY word, streak""",
)

TRENDING_PHRASES = statement(
    REVIEWS,
    SHOWN_WORDS,
    """
    phrases AS (
        SELECT a.sent_at, a.word || ' ' || b.word AS word
        FROM words AS a JOIN words AS b ON a.message_id = b.message_id AND b.position = a.position + 1)""",
    _ranked_counts_cte("phrases"),
    "SELECT window_start, place, word AS phrase, word_count AS phrase_count FROM counts WHERE place <= 10",
)

MONTHLY_TOP_WORDS = statement(
    EXPORTED_REVIEWS,
    SHOWN_WORDS,
    """
    listed AS (
        SELECT date_trunc('month', reviewed_at)::DATE AS month_start,
               (row_number() OVER (PARTITION BY month_start ORDER BY count(*) DESC, word))::INT AS place,
               word, count(*) AS word_count
        FROM words WHERE year(reviewed_at) >= 1970 GROUP BY month_start, word QUALIFY place <= 10)""",
    """
    SELECT listed.*, before.place AS previous_place
    FROM listed LEFT JOIN listed AS before
      ON before.word = listed.word AND before.month_start = listed.month_start - INTERVAL 1 MONTH""",
)

FORECAST_WORD_COUNTS = statement(
    REVIEWS,
    SHOWN_WORDS,
    """
    counts AS (
        SELECT word, 10 - date_diff('minute', sent_at, (SELECT max(sent_at) FROM reviews)) AS x, count(*) AS seen
        FROM words GROUP BY ALL),
    lines AS (
        SELECT word, sum(seen)::BIGINT AS occurrences,
               regr_slope(coalesce(seen, 0), x) AS rise, regr_intercept(coalesce(seen, 0), x) + 10 * rise AS next
        FROM (SELECT DISTINCT word, unnest(range(10)) AS x FROM counts) LEFT JOIN counts USING (word, x)
        GROUP BY word HAVING occurrences >= 5)""",
    """
    SELECT word, occurrences, if(abs(rise) <= 1e-12, 0, rise) AS slope, if(next <= 1e-12, 0, next) AS forecast
    FROM lines""",
)

BOOK_KEYWORDS = statement(
    REVIEWS,
    SHOWN_WORDS,
    """
    counts AS (
        SELECT book, word, count(*) AS word_count, count(*) OVER (PARTITION BY word) AS books
        FROM words WHERE book IS NOT NULL GROUP BY book, word),
    weighted AS (
        SELECT *, word_count * (1 + ln((SELECT count(DISTINCT book) FROM counts) / books)) AS weight FROM counts)""",
    """
    SELECT book, (row_number() OVER (PARTITION BY book ORDER BY weight DESC, word))::INT AS place,
           word, word_count, books, weight
    FROM weighted QUALIFY place <= 10""",
)

STOP_WORD_CANDIDATES = statement(
    REVIEWS,
    SHOWN_WORDS,
    """
    spread AS (
        SELECT word, count(DISTINCT message_id) AS reviews, (SELECT count(review) FROM reviews) AS total,
               regexp_replace(word, '^[^a-z]+|[^a-z]+$', '', 'g') IN (SELECT word FROM stop_words) AS punctuated
        FROM words GROUP BY word)""",
    """
    SELECT word, if(punctuated, 'punctuated', 'common') AS reason, reviews, reviews / total AS share
    FROM spread WHERE punctuated OR 20 * reviews >= total""",
)

WORD_ASSOCIATIONS = statement(
    REVIEWS,
    SHOWN_WORDS,
    _PAIRS,
    """
    SELECT word_a, word_b, together, together * total / (with_a * with_b) AS lift
    FROM (SELECT *, (SELECT count(DISTINCT message_id) FROM words) AS total FROM pairs)
    WHERE 1000 * together >= total AND together * total >= 2 * with_a * with_b""",
)

WORD_THEME_GROUPS = statement(
    REVIEWS,
    SHOWN_WORDS,
    _PAIRS,
    """
    links AS (
        SELECT unnest([word_a, word_b]) AS word, unnest([word_b, word_a]) AS other, unnest([with_a, with_b]) AS messages
        FROM pairs WHERE 5 * together >= with_a + with_b - together),
    reach AS (
        SELECT word, word AS member, messages FROM links
        UNION
        SELECT links.other, member, reach.messages FROM reach JOIN links USING (word))""",
    """
    SELECT word, first(member ORDER BY messages DESC, member) AS theme, count(*) AS group_size
    FROM reach GROUP BY word""",
)

KEYWORD_GRAPH_RANK = statement(
    REVIEWS,
    SHOWN_WORDS,
    """
    neighbours AS (
        SELECT word AS a, lead(word) OVER (PARTITION BY message_id ORDER BY position) AS b FROM words QUALIFY a <> b),
    links AS MATERIALIZED (
        SELECT word, other, count(*) AS weight
        FROM (SELECT unnest([a, b]) AS word, unnest([b, a]) AS other FROM neighbours) GROUP BY ALL),
    scores AS (
        SELECT 0 AS iteration, word, sum(weight)::BIGINT AS strength, 1::DOUBLE AS score FROM links GROUP BY word
        UNION ALL
        SELECT iteration + 1, other, sum(weight)::BIGINT, 0.15 + 0.85 * sum(score * weight / strength)
        FROM scores JOIN links USING (word) WHERE iteration < 20 GROUP BY iteration, other)""",
    "SELECT word, strength, score FROM scores WHERE iteration = 20",
)
