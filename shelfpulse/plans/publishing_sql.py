"""DuckDB reference queries for the reports in :mod:`shelfpulse.plans.publishing`."""

from shelfpulse.plans.common_sql import (
    REVIEWS,
    SCORED,
    STREAM_WORDS,
    message_text,
    snap_to_zero,
    statement,
)

_RECORDS = r"""
    lines AS (
        SELECT export_id, file_name, unnest(found) AS line, generate_subscripts(found, 1) AS line_no
        FROM (SELECT *, regexp_extract_all(csv_text, '(?:"[^"]*"|[^"\r\n])+') AS found FROM review_files)),
    split AS (
        SELECT *, [CASE WHEN cell LIKE ',"%' THEN replace(cell[3:-2], '""', '"') ELSE cell[2:] END
                   FOR cell IN regexp_extract_all(',' || line, ',(?:"[^"]*"|[^",])*')] AS cells
        FROM lines),
    headers AS (
        SELECT export_id, header, list_has_all(header, ['Title', 'review/text']) AS is_complete
        FROM (SELECT export_id, [trim(name) FOR name IN cells] AS header FROM split WHERE line_no = 1)),
    records AS (
        SELECT *, len(cells) - len(header) AS surplus
        FROM split JOIN headers USING (export_id) WHERE line_no > 1)"""


def _cell(column_name: str) -> str:
    return f"nullif(cells[list_position(header, '{column_name}')], '')"


def _integer_cell(column_name: str, data_type: str) -> str:
    return f"try_cast(nullif(regexp_extract({_cell(column_name)}, '^[+-]?[0-9]+$'), '') AS {data_type})"


_PUBLISHED = f"""
    reviews AS (
        SELECT {message_text(_cell("Title"))} AS book, {message_text(_cell("review/text"))} AS review
        FROM records WHERE is_complete AND surplus <= 0)"""

PUBLISH_REVIEW_FILES = statement(
    _RECORDS, _PUBLISHED, "SELECT book, review FROM reviews"
)

SKIPPED_EXPORT_RECORDS = statement(
    _RECORDS,
    """
    SELECT file_name, 'too_many_cells' AS reason, line AS record, count(*) AS copies
    FROM records WHERE is_complete AND surplus > 0 GROUP BY ALL
    UNION
    SELECT file_name, CASE WHEN header IS NULL THEN 'empty' ELSE 'missing_column' END, NULL, 0
    FROM review_files LEFT JOIN headers USING (export_id) WHERE is_complete IS NOT TRUE""",
)

LOAD_REVIEW_FILES = statement(
    _RECORDS,
    f"""
    SELECT file_name, {_cell("Title")} AS title, {_cell("reviewer")} AS reviewer,
           {_integer_cell("review/score", "INT")} AS stars,
           try(make_timestamp({_integer_cell("review/time", "BIGINT")} * 1000000)) AS reviewed_at,
           {_cell("category")} AS category, {_cell("review/text")} AS review_text
    FROM records WHERE surplus <= 0""",
)

AUDIT_REVIEW_FILES = statement(
    _RECORDS,
    """
    SELECT export_id,
           CASE WHEN header IS NULL THEN 'empty' WHEN is_complete THEN 'ok' ELSE 'missing_column' END AS status,
           coalesce(total, 0) AS records, coalesce(short, 0) AS short_records, coalesce(long, 0) AS long_records,
           CASE WHEN is_complete THEN coalesce(total - long, 0) ELSE 0 END AS publishable,
           nullif(min(export_id) OVER (PARTITION BY csv_text), export_id) AS copy_of
    FROM review_files
    LEFT JOIN headers USING (export_id)
    LEFT JOIN (SELECT export_id, count(*) AS total, count(*) FILTER (surplus < 0) AS short,
                      count(*) FILTER (surplus > 0) AS long
               FROM records GROUP BY export_id) USING (export_id)""",
)

REVIEW_FILES_END_TO_END = statement(
    _RECORDS,
    _PUBLISHED,
    STREAM_WORDS,
    SCORED,
    f"""
    SELECT 'word' AS kind, word AS name, count(*) AS total, NULL::DOUBLE AS avg_sentiment
    FROM words GROUP BY word
    UNION ALL
    SELECT 'book', book, count(*), {snap_to_zero("avg(sentiment)")} FROM scored GROUP BY book""",
)

_EXPORTED = f"""
    exported AS (
        SELECT row_id, {message_text("title")} AS book, {message_text("review_text")} AS review
        FROM review_rows)"""

PUBLISH_CAPPED_REVIEWS = statement(
    _EXPORTED, "SELECT * FROM exported ORDER BY row_id LIMIT 50000"
)

PUBLISH_PROGRESS = """
    SELECT (position - 1) // 200 + 1 AS chunk_no, min(row_id) AS first_row_id, max(row_id) AS last_row_id,
           count(*) AS sent, max(position) AS total_sent, max(position) % 1000 = 0 AS progress_mark
    FROM (SELECT row_id, row_number() OVER (ORDER BY row_id) AS position FROM review_rows)
    GROUP BY chunk_no"""

RECONCILE_PUBLISHED_REVIEWS = statement(
    _EXPORTED,
    REVIEWS,
    """
    compared AS (
        SELECT book, review, coalesce(sent, 0) AS expected, coalesce(seen, 0) AS delivered
        FROM (SELECT book, review, count(*) AS sent FROM exported GROUP BY ALL)
        FULL JOIN (SELECT book, review, count(*) AS seen FROM reviews
                   WHERE book IS NOT NULL AND review IS NOT NULL GROUP BY ALL) USING (book, review))""",
    """
    SELECT *, CASE WHEN expected = 0 THEN 'unexpected' WHEN delivered < expected THEN 'lost'
                   ELSE 'duplicated' END AS status
    FROM compared WHERE expected <> delivered""",
)
