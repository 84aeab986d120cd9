"""Unit tests for column expressions, using hand-written inputs."""

import json
import math
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfpulse.functions import arrays, labels, text, times
from shelfpulse.functions.numbers import exact_product
from shelfpulse.functions.payloads import MISSING_MARKERS, encode_payload
from shelfpulse.functions.polarity import Lexicon, build_lookup
from shelfpulse.operators.messages import (
    decode_messages,
    score_reviews,
    score_reviews_with_modifiers,
)
from shelfpulse.storage.parquet import create_local_df
from tests.support import (
    LEXICON,
    STOP_WORDS,
    at,
    create_reviews_df,
    collect_sorted_rows,
)


def evaluate(spark, data_type, values, expression):
    """Evaluate ``expression`` on a ``value`` column built from ``values`` and return the results."""
    df = create_local_df(spark, [(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(expression).collect()]


def test_words_keep_punctuation_and_split_on_ascii_whitespace_only(spark):
    cases = {
        " The\tGOOD,\r\nthe,\vand\fÉCLAT ": ["good,", "the,", "éclat"],
        "no\N{NO-BREAK SPACE}break": ["no\N{NO-BREAK SPACE}break"],
        "a 📚 📚📚 nan": ["📚📚", "nan"],
        "": [],
        None: None,
    }
    assert evaluate(spark, "string", cases, text.words("value", STOP_WORDS)) == list(
        cases.values()
    )


def test_stop_words_support_special_characters(spark):
    stop_words = ["it's", "a\\", '"q"', "${env:home}", "--", "📚📚", "éé", "x') or ('"]
    values = [*stop_words, "its", "a\\\\", None]
    assert evaluate(spark, "string", values, text.is_word("value", stop_words)) == [
        False
    ] * 8 + [True, True, None]
    assert evaluate(spark, "string", ["ab", "a", None], text.is_word("value", [])) == [
        True,
        False,
        None,
    ]


def test_tokens_are_not_split_at_removed_characters(spark):
    cases = {"good.Bad": ["goodbad"], " Isn't  5/5 café ": ["isnt", "caf"], "1 2": []}
    assert evaluate(spark, "string", cases, text.tokens("value")) == list(
        cases.values()
    )


def test_payloads_are_fully_decoded_or_rejected(spark):
    # The malformed payloads are synthetic.
    cases = {
        json.dumps({"x": 1, "review": " é📚", "book": "nan"}).encode(): (
            "nan",
            " é📚",
            None,
        ),
        b'{"book": 1984, "review": {"a": [true]}}': ("1984", '{"a":[true]}', None),
        b"{'book': 'a', 'review': 'first', 'review': 'last'} trailing": (
            "a",
            "last",
            None,
        ),
        b'{"review": "", "unreadable": "only another field"}': (None, "", None),
        b'{"book": "a", "review": null}': ("a", None, "no_review"),
        b'{"Book": "a", "Review": "b"}': (None, None, "no_review"),
        b'{"book": "a", "review": "b"': (None, None, "bad_json"),
        b'[{"book": "a", "review": "b"}]': (None, None, "bad_json"),
        b"\x80\xfe": (None, None, "bad_json"),
        b" ": (None, None, "bad_json"),
        b"": (None, None, "no_payload"),
        None: (None, None, "no_payload"),
    }
    decoded_df = decode_messages(
        create_local_df(spark, [(case,) for case in cases], "payload binary")
    )
    assert [tuple(row) for row in decoded_df.drop("payload").collect()] == list(
        cases.values()
    )


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.text() | st.sampled_from([None, *MISSING_MARKERS]), min_size=30, max_size=60
    )
)
def test_payload_encoding_round_trips_arbitrary_text(spark, values):
    payloads = evaluate(
        spark, "string", values, encode_payload(F.col("value"), F.lit("fine"))
    )
    expected_books = [
        "nan" if value is None or value in MISSING_MARKERS else value
        for value in values
    ]
    assert [json.loads(payload) for payload in payloads] == [
        {"book": book, "review": "fine"} for book in expected_books
    ]


def test_score_is_mean_polarity_of_lexicon_words(spark):
    reviews_df = create_reviews_df(
        spark, ["Good, GREAT! plain", "not good", "good.Bad", "    ", "bad", None]
    )
    assert collect_sorted_rows(
        score_reviews(reviews_df, LEXICON), "message_id", "hits", "sentiment"
    ) == [
        (0, 3, 0.5),
        (1, 1, 0.5),
        (2, 0, 0.0),
        (3, 0, 0.0),
    ]


def test_modifier_applies_only_to_next_token(spark):
    reviews_df = create_reviews_df(
        spark, ["not. 5 good", "very great", "not very good", "not so good", "bad very"]
    )
    scored_df = score_reviews_with_modifiers(reviews_df, LEXICON)
    assert collect_sorted_rows(scored_df, "message_id", "modified", "sentiment") == [
        (0, 1, -0.25),
        (1, 1, 1.0),
        (2, 1, 0.75),
        (3, 0, 0.5),
        (4, 0, -0.5),
    ]


def test_score_is_identical_regardless_of_word_order(spark):
    lexicon = Lexicon({"aa": 0.1, "bb": 0.2, "cc": -0.3})
    scored_df = score_reviews(
        create_reviews_df(spark, ["aa bb cc", "cc bb aa", "bb cc aa"]), lexicon
    )
    assert len(set(collect_sorted_rows(scored_df, "sentiment"))) == 1


def test_lookup_finds_every_entry_in_large_lexicon(spark):
    polarities = {f"wörd{i}": i / 8 for i in range(20_000)}
    lookup = arrays.evaluate_once(build_lookup(polarities)(F.col("value")))
    assert evaluate(spark, "string", [*polarities, "other", "", None], lookup) == [
        *polarities.values(),
        None,
        None,
        None,
    ]


@pytest.mark.parametrize("score", [score_reviews, score_reviews_with_modifiers])
def test_lexicon_is_constant_folded_even_for_local_data(spark, score):
    plan = (
        score(create_reviews_df(spark, ["good"]), LEXICON)
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    assert "crc32" in plan and "from_json" not in plan


def test_label_lower_bounds_are_inclusive_and_nan_gets_lowest_label(spark):
    cases = {
        1.0: "very_positive",
        -1.0: "very_negative",
        math.nan: "very_negative",
        None: None,
    }
    for label, next_lower in zip(labels.LABELS, labels.LABELS[1:]):
        cases |= {
            label.lower_bound: label.key,
            math.nextafter(label.lower_bound, -1): next_lower.key,
        }
    assert evaluate(spark, "double", cases, labels.label_key(F.col("value"))) == list(
        cases.values()
    )


def test_timestamp_conversion_is_unaffected_by_session_time_zone_dst(spark):
    timestamps = [
        at(30),
        datetime(2024, 11, 3, 1, 30),
        datetime(1969, 12, 31, 23, 59, 59, 1),
        datetime(9999, 1, 1),
    ]
    expected_micros = [(ts - times.EPOCH) // times.MICROSECOND for ts in timestamps]
    timestamp_col = times.ntz_to_timestamp("value")
    assert (
        evaluate(spark, "timestamp_ntz", timestamps, F.unix_micros(timestamp_col))
        == expected_micros
    )
    assert (
        evaluate(
            spark, "timestamp_ntz", timestamps, times.timestamp_to_ntz(timestamp_col)
        )
        == timestamps
    )


def test_floor_time_rounds_pre_epoch_timestamps_down(spark):
    floored_col = times.floor_time("value", times.MINUTE)
    assert evaluate(
        spark, "timestamp_ntz", [datetime(1969, 12, 31, 23, 59, 59), at(1)], floored_col
    ) == [
        datetime(1969, 12, 31, 23, 59),
        at(1),
    ]


@pytest.mark.parametrize("windows", [times.TREND_WINDOWS, times.SENTIMENT_WINDOWS])
def test_batch_and_streaming_windows_match(spark, windows):
    events_df = create_local_df(
        spark, [(at(0),), (at(0, 59.999999),), (at(7, 1),)], "time timestamp_ntz"
    )
    batch_df = events_df.select(
        "time", windows.starts(times.floor_time("time", times.MINUTE))
    )
    assert collect_sorted_rows(batch_df) == collect_sorted_rows(
        events_df.select("time", windows.of("time").start)
    )


def test_product_of_large_counts_is_exact(spark):
    assert evaluate(
        spark, "bigint", [10**15 + 1], exact_product(F.col("value"), 10**15 - 1)
    ) == [10**30 - 1]
