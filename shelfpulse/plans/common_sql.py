"""Shared SQL fragments for the DuckDB reference queries used to test the reports.

Each block is a list of common table expressions (CTEs). The queries define a report's expected
output as simply as possible, are not optimized for scale, and share no code with the Spark implementation.
"""


def statement(*parts: str) -> str:
    """Build a query from CTE blocks followed by a final ``SELECT``."""
    *ctes, select = parts
    return f"WITH RECURSIVE {', '.join(ctes)} {select}"


def pieces(text_expr: str) -> str:
    """Return SQL that lowercases text and splits it on ASCII whitespace."""
    return rf"regexp_split_to_array(lower({text_expr}), '[\t-\r ]+')"


def tokens(text_expr: str) -> str:
    """Return SQL that lowercases text, removes everything except ASCII letters and whitespace, and tokenizes it."""
    return rf"regexp_extract_all(regexp_replace(lower({text_expr}), '[^a-z\t-\r ]', '', 'g'), '[a-z]+')"


def is_word(token_expr: str, stage_filter: str = "true") -> str:
    """Return a predicate that excludes tokens shorter than two characters and stop words matching ``stage_filter``."""
    return f"(length({token_expr}) > 1 AND {token_expr} NOT IN (SELECT word FROM stop_words WHERE {stage_filter}))"


def words(stage_filter: str) -> str:
    """Build the ``words`` CTE, which explodes ``reviews`` into one row per ``word`` and ``position``."""
    return f"""
    pieces AS (
        SELECT * EXCLUDE (review, parts), unnest(parts) AS word, generate_subscripts(parts, 1) AS position
        FROM (SELECT *, {pieces("review")} AS parts FROM reviews)),
    words AS (SELECT * FROM pieces WHERE {is_word("word", stage_filter)})"""


def windowed(relation: str, window_minutes: int) -> str:
    """Build a subquery that repeats each row of ``relation`` for every sliding window containing its ``sent_at``."""
    return f"""(
        SELECT *, window_start + INTERVAL {window_minutes} MINUTE AS window_end
        FROM (SELECT *, date_trunc('minute', sent_at) - to_minutes(unnest(range({window_minutes}))) AS window_start
              FROM {relation}))"""


def in_time(relation: str, window_minutes: int, watermark_minutes: int) -> str:
    """Build the ``in_time`` CTE: :func:`windowed` rows not dropped by the watermark, given ten-minute batches."""
    return f"""
    cutoffs AS (
        SELECT slot, max(newest) OVER (ORDER BY slot ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING)
                     - INTERVAL {watermark_minutes} MINUTE AS cutoff
        FROM (SELECT DISTINCT slot FROM reviews)
        LEFT JOIN (SELECT slot, max(sent_at) AS newest FROM {relation} GROUP BY slot) USING (slot)),
    in_time AS (
        SELECT * FROM {windowed(relation, window_minutes)} JOIN cutoffs USING (slot)
        WHERE cutoff IS NULL OR window_end > cutoff)"""


def message_text(cell_expr: str) -> str:
    """Return SQL that replaces missing export values with ``'nan'``, as in published messages."""
    return f"""CASE WHEN coalesce({cell_expr}, '') IN ('', 'NA', 'N/A', 'n/a', 'None', 'null', 'NULL', 'NaN')
               THEN 'nan' ELSE {cell_expr} END"""


def _label_case_expr(score_expr: str, *values: str) -> str:
    *when_values, else_value = values
    when_clauses = (
        f"WHEN {score_expr} >= {threshold}::DOUBLE THEN '{value}'"
        for threshold, value in zip(
            ("0.6", "0.3", "-0.3", "-0.6"), when_values, strict=True
        )
    )
    return f"CASE {' '.join(when_clauses)} ELSE '{else_value}' END"


def label(score_expr: str) -> str:
    """Return SQL that maps a sentiment score to its display label."""
    return _label_case_expr(
        score_expr,
        "😊 Very Positive",
        "🙂 Positive",
        "😐 Neutral",
        "🙁 Negative",
        "😠 Very Negative",
    )


def color(score_expr: str) -> str:
    """Return SQL that maps a sentiment score to its label color."""
    return _label_case_expr(
        score_expr, "#43a047", "#66bb6a", "#fbc02d", "#ef6c00", "#d32f2f"
    )


def snap_to_zero(value_expr: str) -> str:
    """Return SQL that rounds near-zero values to zero to suppress floating-point error."""
    return f"CASE WHEN abs({value_expr}) <= 1e-12 THEN 0 ELSE {value_expr} END"


# DuckDB only parses strict JSON: no single quotes, trailing text or duplicate keys.
REVIEWS = """
    bodies AS (
        SELECT *, CASE WHEN json_valid(body) THEN body END AS json
        FROM (SELECT *, try(decode(payload)) AS body FROM review_messages)),
    reviews AS (
        SELECT message_id, sent_at, arrived_at, time_bucket(INTERVAL 10 MINUTE, arrived_at) AS slot,
               json ->> '$.book' AS book, json ->> '$.review' AS review
        FROM bodies)"""

EXPORTED_REVIEWS = "reviews AS (SELECT row_id, stars, reviewed_at, review_text AS review FROM review_rows)"

STREAM_WORDS = words("stage = 1")
SHOWN_WORDS = words("true")

SCORED = f"""
    scorable AS (SELECT DISTINCT review FROM reviews WHERE length(review) > 3),
    polar AS (
        SELECT review, count(*) AS hits, avg(polarity) AS mean
        FROM (SELECT review, unnest({tokens("review")}) AS word FROM scorable)
        JOIN sentiment_lexicon USING (word) WHERE kind = 'polar' GROUP BY review),
    scored AS (
        SELECT reviews.*, coalesce(hits, 0)::INT AS hits, coalesce(mean, 0)::FLOAT::DOUBLE AS sentiment
        FROM reviews LEFT JOIN polar USING (review) WHERE length(review) > 3)"""
