"""Input table schemas. All ``timestamp_ntz`` values are in UTC."""

REVIEW_ROWS = """
    row_id bigint, title string, reviewer string, stars int, reviewed_at timestamp_ntz,
    category string, review_text string
"""

REVIEW_FILES = "export_id bigint, file_name string, csv_text string"

MESSAGES = """
    message_id bigint, topic string, partition_no int, log_offset bigint, msg_key binary,
    payload binary, sent_at timestamp_ntz, arrived_at timestamp_ntz
"""

PAYLOAD = "book string, review string"

SINK_FILES = """
    file_id bigint, sink string, file_path string, modified_at timestamp_ntz, size_bytes bigint,
    intact boolean
"""

WINDOW = "struct<start: timestamp_ntz, end: timestamp_ntz>"

TREND_UPDATES = f"file_id bigint, time_window {WINDOW}, word string, token string, word_count bigint"

SENTIMENT_UPDATES = (
    f"file_id bigint, time_window {WINDOW}, book string, avg_sentiment double"
)

LEXICON = "word string, polarity double, kind string"

STOP_WORDS = "word string, stage int"

TABLES = {
    "review_rows": REVIEW_ROWS,
    "review_files": REVIEW_FILES,
    "review_messages": MESSAGES,
    "sink_files": SINK_FILES,
    "trend_updates": TREND_UPDATES,
    "sentiment_updates": SENTIMENT_UPDATES,
    "sentiment_lexicon": LEXICON,
    "stop_words": STOP_WORDS,
}
