"""DuckDB reference queries for the reports in :mod:`shelfpulse.plans.topic`."""

from shelfpulse.plans.common_sql import REVIEWS, STREAM_WORDS, statement, windowed

PARSE_MESSAGES_STREAM = statement(
    REVIEWS, "SELECT message_id, book, review, sent_at FROM reviews"
)

QUARANTINE_MESSAGES_STREAM = statement(
    REVIEWS,
    """
    SELECT message_id, partition_no, log_offset, sent_at, coalesce(octet_length(payload), 0) AS payload_bytes,
           CASE WHEN payload_bytes = 0 THEN 'no_payload'
                WHEN json_type(json) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
                ELSE 'no_review' END AS reason
    FROM bodies WHERE (json ->> '$.review') IS NULL""",
)

LOST_OFFSET_RANGES = """
    SELECT partition_no, lag(log_offset) OVER log + 1 AS first_missing, log_offset - 1 AS last_missing,
           log_offset - lag(log_offset) OVER log - 1 AS missing,
           lag(arrived_at) OVER log AS arrived_before, arrived_at AS arrived_after
    FROM review_messages
    WINDOW log AS (PARTITION BY partition_no ORDER BY log_offset)
    QUALIFY missing > 0"""

TOPIC_PARTITION_LOAD = """
    SELECT date_trunc('minute', arrived_at) AS minute_start, partition_no, count(*) AS messages,
           sum(coalesce(octet_length(payload), 0))::BIGINT AS payload_bytes, max(log_offset) AS last_offset,
           count(*) / sum(count(*)) OVER (PARTITION BY minute_start) AS share
    FROM review_messages GROUP BY minute_start, partition_no"""

TRIGGER_WATERMARK_LOG = statement(
    "timed AS (SELECT date_trunc('minute', arrived_at) AS batch_start, sent_at FROM review_messages)",
    """
    batches AS (
        SELECT batch_start, row_number() OVER so_far - 1 AS batch_no, count(*) AS input_rows,
               (sum(count(*)) OVER so_far)::BIGINT AS total_rows,
               max(max(sent_at)) OVER before - INTERVAL 3 MINUTE AS trend_watermark,
               max(max(sent_at)) OVER before - INTERVAL 5 MINUTE AS sentiment_watermark
        FROM timed GROUP BY batch_start
        WINDOW so_far AS (ORDER BY batch_start),
               before AS (ORDER BY batch_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))""",
    """
    SELECT batches.*, count(*) FILTER (sent_at < trend_watermark) AS behind_trend,
           count(*) FILTER (sent_at < sentiment_watermark) AS behind_sentiment
    FROM batches JOIN timed USING (batch_start) GROUP BY ALL""",
)

WATERMARK_DELAY_LOSS = statement(
    """
    late AS (
        SELECT max(sent_at) OVER (ORDER BY arrived_at RANGE UNBOUNDED PRECEDING EXCLUDE GROUP) - sent_at AS lateness
        FROM review_messages)""",
    """
    losses AS (
        SELECT delay_minutes, (SELECT count(*) FROM late WHERE lateness > to_minutes(delay_minutes)) AS late_messages
        FROM (SELECT unnest([0, 1, 3, 5, 10, 30, 60]) AS delay_minutes))""",
    "SELECT *, late_messages / greatest(1, (SELECT count(*) FROM late)) AS late_share FROM losses",
)

OPEN_STATE_PER_MINUTE = statement(
    REVIEWS,
    STREAM_WORDS,
    f"""
    pairs AS (
        SELECT job, date_trunc('minute', arrived_at) AS batch, window_end, name, max(sent_at) AS newest
        FROM (SELECT 'trends' AS job, arrived_at, sent_at, window_end, word AS name FROM {windowed("words", 2)}
              UNION ALL
              SELECT 'sentiment', arrived_at, sent_at, window_end, book FROM {windowed("reviews", 3)}
              WHERE length(review) > 3)
        GROUP BY ALL),
    batches AS (
        SELECT job, batch_start,
               (SELECT max(newest) FROM pairs WHERE pairs.job = jobs.job AND batch < batch_start) - delay AS watermark
        FROM (SELECT DISTINCT date_trunc('minute', arrived_at) AS batch_start FROM reviews),
             (VALUES ('trends', INTERVAL 3 MINUTE), ('sentiment', INTERVAL 5 MINUTE)) jobs(job, delay))""",
    """
    SELECT batches.job, batch_start, watermark,
           count(DISTINCT (window_end, name)) FILTER (window_end IS NOT NULL) AS open_pairs,
           count(DISTINCT window_end) AS open_windows
    FROM batches LEFT JOIN pairs
      ON pairs.job = batches.job AND batch <= batch_start AND window_end > coalesce(watermark, '-infinity')
    GROUP BY ALL""",
)
