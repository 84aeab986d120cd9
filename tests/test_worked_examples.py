"""Hand-calculated test cases covering each report's thresholds and tie-breaking rules. All reviews are synthetic."""

from datetime import date, datetime
from math import log

import pytest
from pytest import approx

from shelfpulse.plans.catalog import all_reports
from tests.support import at, payload, collect_sorted_rows, write_tables

POLARITIES = {
    "great": 1.0,
    "good": 0.5,
    "fine": 0.3,
    "plain": 0.0,
    "weak": -0.3,
    "bad": -0.5,
    "awful": -1.0,
}
WORD_LISTS = {
    "sentiment_lexicon": [
        *((word, value, "polar") for word, value in POLARITIES.items()),
        ("not", -0.5, "negator"),
        ("very", 1.5, "intensifier"),
    ],
    "stop_words": [("the", 1), ("and", 1), ("about", 2)],
}
ELEVEN_WORDS = [f"w{letter}" for letter in "abcdefghijk"]


@pytest.fixture
def report(spark, tmp_path):
    """Run a report on the given tables and return its sorted rows."""

    def run_report(name, **tables):
        return collect_sorted_rows(
            all_reports()[name](spark, write_tables(tmp_path, **WORD_LISTS, **tables))
        )

    return run_report


def topic(*reviews):
    """Build messages from ``(minute, review)`` or ``(minute, review, book)`` tuples, with no arrival delay."""
    rows = [
        (i, "t", 0, i, None, payload(*body), at(minute), at(minute))
        for i, (minute, *body) in enumerate(reviews)
    ]
    return {"review_messages": rows}


def make_messages(*timings):
    """Build messages from ``(arrival minute, sent minute)`` tuples."""
    rows = [
        (i, "t", 0, i, None, payload("sand"), at(sent), at(arrived))
        for i, (arrived, sent) in enumerate(timings)
    ]
    return {"review_messages": rows}


def export(*records):
    """Build review export rows from ``(stars, day, review)`` tuples."""
    return {
        "review_rows": [
            (i, "Dune", None, stars, day, None, text)
            for i, (stars, day, text) in enumerate(records)
        ]
    }


def folder(sink, *files):
    """Build a sink's file listing and updates from per-file ``(window start, key, value)`` rows, oldest file first."""
    listing = [
        (i, sink, f"{sink}/{i}.parquet", at(100 + i), 1, True)
        for i in range(len(files))
    ]
    table, token_padding = (
        ("trend_updates", [None]) if sink == "trends" else ("sentiment_updates", [])
    )
    rows = [
        (i, {"start": at(start), "end": at(start + 2)}, key, *token_padding, value)
        for i, file_rows in enumerate(files)
        for start, key, value in file_rows
    ]
    return {"sink_files": listing, table: rows}


def test_top_words_keeps_ten_and_breaks_ties_alphabetically(report):
    rows = report(
        "top_words_per_window", **topic((0, " ".join([*ELEVEN_WORDS, "the about x"])))
    )
    assert rows == [
        (at(start), i + 1, ELEVEN_WORDS[i], 1, approx(1 / 11))
        for start in (-1, 0)
        for i in range(10)
    ]


def test_streak_ends_on_empty_window_or_rank_outside_top_ten(report):
    reviews = [
        (0, "zz"),
        (2, "zz zz aa aa"),
        (5, "zz"),
        (6, " ".join(ELEVEN_WORDS[:10])),
        (7, "zz"),
    ]
    assert [
        row[1:]
        for row in report("top_word_streaks", **topic(*reviews))
        if row[0] == "zz"
    ] == [
        (at(-1), at(2), 4, 1, 2),
        (at(4), at(4), 1, 1, 1),
        (at(7), at(7), 1, 1, 1),
    ]


def test_phrases_overlap_but_do_not_span_filtered_words(report):
    rows = report(
        "trending_phrases",
        **topic((0, "ha ha\tHA the end"), (0, "red sand x dry land")),
    )
    ranked = [(1, "ha ha", 2), (2, "dry land", 1), (3, "red sand", 1)]
    assert rows == [(at(start), *phrase) for start in (-1, 0) for phrase in ranked]


def test_rising_words_require_five_occurrences_and_lift_of_at_least_three(report):
    before = "old " * 15 + "even under under"
    after = "even " * 5 + "under " * 5 + "few " * 4 + "old"
    expected = [(at(start), "even", 5, 1, approx(3)) for start in (1, 2)]
    assert report("rising_words", **topic((0, before), (2, after))) == expected


def test_previous_rank_is_null_after_month_without_reviews(report):
    records = [
        (5, datetime(1969, 12, 31), "aa"),
        (5, datetime(1970, 1, 1), "bb aa"),
        (5, None, "aa"),
    ]
    records += [(5, datetime(1970, 2, 28), "bb bb aa"), (5, datetime(1970, 4, 1), "aa")]
    assert report("monthly_top_words", **export(*records)) == [
        (date(1970, 1, 1), 1, "aa", 1, None),
        (date(1970, 1, 1), 2, "bb", 1, None),
        (date(1970, 2, 1), 1, "bb", 2, 2),
        (date(1970, 2, 1), 2, "aa", 1, 1),
        (date(1970, 4, 1), 1, "aa", 1, None),
    ]


def test_forecast_uses_last_ten_complete_minutes_and_is_non_negative(report):
    reviews = [
        (-0.5, "few up"),
        (0, "down " * 5),
        (9.5, "up " * 5 + "few " * 4),
        (10, "few down"),
    ]
    slope = 5 * 4.5 / 82.5
    expected = [("down", 5, approx(-slope), 0.0), ("up", 5, approx(slope), approx(2.0))]
    assert report("forecast_word_counts", **topic(*reviews)) == expected


def test_keywords_with_lower_document_frequency_rank_higher(report):
    reviews = [
        (0, "both sand dust"),
        (0, "both", "Emma"),
        (0, "the", "Wordless"),
        (0, "sand", None),
    ]
    assert report("book_keywords", **topic(*reviews)) == [
        ("Dune", 1, "dust", 1, 1, approx(1 + log(2))),
        ("Dune", 2, "sand", 1, 1, approx(1 + log(2))),
        ("Dune", 3, "both", 1, 2, 1.0),
        ("Emma", 1, "both", 1, 2, 1.0),
    ]


def test_word_in_five_percent_of_reviews_is_flagged_as_common(report):
    reviews = [(0, "usual (the),"), (0, "usual usual rare"), *[(0, "")] * 38, (0, None)]
    expected = [("(the),", "punctuated", 1, 0.025), ("usual", "common", 2, 0.05)]
    assert report("stop_word_candidates", **topic(*reviews)) == expected


def test_association_requires_five_reviews_and_lift_of_at_least_two(report):
    texts = ["aa bb"] * 5 + ["bb"] * 10 + ["cc dd"] * 5 + ["dd ee ff"] * 4 + ["dd"] * 6
    texts[5] += " dd"
    assert report("word_associations", **topic(*((0, text) for text in texts))) == [
        ("aa", "bb", 5, 2.0)
    ]


def test_theme_requires_twenty_percent_review_overlap_and_is_named_after_most_frequent_word(
    report,
):
    texts = (
        ["aa bb"] * 5
        + ["aa", "bb"] * 10
        + ["cc dd"] * 5
        + ["cc"] * 10
        + ["dd"] * 11
        + ["ee ff"] * 5
        + ["ff"]
    )
    expected = [("aa", "aa", 2), ("bb", "aa", 2), ("ee", "ff", 2), ("ff", "ff", 2)]
    assert (
        report("word_theme_groups", **topic(*((0, text) for text in texts))) == expected
    )


def test_sentiment_alert_requires_minimum_drop_and_review_counts(report):
    def make_reviews(book, baseline_words, current_count):
        return [(0, text, book) for text in baseline_words.split()] + [
            (10, "plain", book)
        ] * current_count

    reviews = make_reviews("alarm", "great good plain plain plain", 2) + make_reviews(
        "one now", "great " * 5, 1
    )
    reviews += make_reviews("four before", "great " * 4, 2) + make_reviews(
        "slight", "great fine plain plain plain", 2
    )
    assert report("sentiment_drop_alerts", **topic(*reviews)) == [
        (at(n), "alarm", 2, 0.0, 0.3) for n in (8, 9, 10)
    ]


def test_sentiment_ranking_breaks_ties_by_review_count_then_title(report):
    texts_by_book = {
        "b": "fine weak plain plain plain",
        "a": "plain " * 5,
        "c": "plain " * 6,
        "few": "great " * 4,
    }
    reviews = [
        (0, text, book)
        for book, texts in texts_by_book.items()
        for text in texts.split()
    ]
    # As 32-bit floats, 0.3 is just above the positive threshold and -0.3 is just below the negative threshold.
    expected = [("a", 5, 0.0, 0, 0, 2), ("b", 5, 0.0, 1, 1, 3), ("c", 6, 0.0, 0, 0, 1)]
    assert report("book_sentiment_ranking", **topic(*reviews)) == expected


def test_negative_window_requires_two_reviews_and_mean_below_threshold(report):
    reviews = [(0, "bad. zz zz"), (0, "bad. aa bb cc dd"), (0, "awful", "alone")]
    reviews += [
        (0, text, "at the bound")
        for text in ("awful", "bad.", "plain", "plain", "plain")
    ]
    ranked = [(1, "bad.", 2), (2, "zz", 2), (3, "aa", 1), (4, "bb", 1), (5, "cc", 1)]
    expected = [
        (at(start), "Dune", -0.5, *word) for start in (-2, -1, 0) for word in ranked
    ]
    assert report("words_behind_negative_windows", **topic(*reviews)) == expected


def test_lexicon_gap_requires_three_reviews_without_sentiment_words(report):
    texts = [
        "splendid, very meh",
        "Splendid splendid x meh",
        "the splendid",
        "plain splendid",
        "meh",
    ]
    assert report("lexicon_gaps", **topic(*((0, text) for text in texts))) == [
        ("splendid", 3, 4, 0.75)
    ]


def test_modifier_scales_only_next_word_and_score_is_clamped(report):
    texts = ["not good", "very great", "not very bad", "not so good"]
    expected = [(0, 1, 1, -0.25), (1, 1, 1, 1.0), (2, 1, 1, -0.75), (3, 1, 0, 0.5)]
    assert (
        report("score_reviews_with_modifiers", **topic(*((0, text) for text in texts)))
        == expected
    )


def test_title_variants_merge_and_break_frequency_ties_alphabetically(report):
    reviews = [
        (0, "great", "the  dune"),
        (0, "plain", " The\tDune"),
        (0, "good", "NaN"),
        (0, "good", " "),
    ]
    assert report("title_variant_sentiment", **topic(*reviews)) == [
        ("the dune", " The\tDune", 2, 2, 0.5)
    ]


def test_sentence_counts_once_per_mentioned_aspect(report):
    reviews = [
        (0, "Great PLOT, plot and ending! Awful. The plot? subplots"),
        (0, "not bad plot"),
        (0, "plot", None),
    ]
    expected = [("Dune", "ending", 1, 1, 1.0), ("Dune", "plot", 3, 2, approx(0.5 / 3))]
    assert report("book_aspect_sentiment", **topic(*reviews)) == expected


def test_compares_star_ratings_with_sentiment_labels(report):
    records = [
        (5, None, "fine"),
        (5, None, "plain"),
        (5, None, "sand"),
        (5, None, "weak"),
        (0, None, "great"),
    ]
    assert report("sentiment_versus_stars", **export(*records)) == [
        (5, "😐 Neutral", 2, 0.5, 1),
        (5, "🙁 Negative", 1, 0.25, 0),
        (5, "🙂 Positive", 1, 0.25, 0),
    ]


def test_reconciliation_compares_review_occurrence_counts(report):
    records = [(5, None, text) for text in ("lost", "lost", "twice", "N/A")]
    messages = topic(
        *((0, text) for text in ("lost", "twice", "twice", "nan", "stray", None))
    )
    assert [
        row[1:]
        for row in report("reconcile_published_reviews", **export(*records), **messages)
    ] == [
        ("lost", 2, 1, "lost"),
        ("stray", 0, 1, "unexpected"),
        ("twice", 1, 2, "duplicated"),
    ]


def test_message_exactly_at_watermark_is_not_late(report):
    assert report(
        "trigger_watermark_log",
        **make_messages((0, 10), (0.5, 0), (5, 7), (5, 5), (5, 4.5)),
    ) == [
        (at(0), 0, 2, 2, None, None, 0, 0),
        (at(5), 1, 3, 5, at(7), at(5), 2, 1),
    ]


def test_watermark_drops_only_messages_exceeding_delay_in_later_batches(report):
    rows = report(
        "watermark_delay_loss", **make_messages((0, 10), (0, -90), (1, 7), (1, 10))
    )
    assert rows == [
        (0, 1, 0.25),
        (1, 1, 0.25),
        *((delay, 0, 0.0) for delay in (3, 5, 10, 30, 60)),
    ]


def test_window_state_is_evicted_when_watermark_reaches_window_end(report):
    assert report(
        "open_state_per_minute",
        **make_messages((0, 0), (0, 0), (0, 4), (1, -9), (1, 6), (7, 6)),
    ) == [
        ("sentiment", at(0), None, 6, 6),
        ("sentiment", at(1), at(-1), 8, 8),
        ("sentiment", at(7), at(1), 7, 7),
        ("trends", at(0), None, 4, 4),
        ("trends", at(1), at(1), 5, 5),
        ("trends", at(7), at(3), 4, 4),
    ]


def test_label_starts_at_threshold_and_persists_across_gaps(report):
    updates = [
        (0, "Dune", 0.3),
        (9, "Dune", 0.59),
        (10, "Dune", 0.6),
        (11, "Dune", -1.0),
        (12, "Dune", 0.3),
    ]
    assert report(
        "sentiment_label_changes", **folder("sentiment", updates, [(11, "Dune", 0.9)])
    ) == [
        ("Dune", "😊 Very Positive", at(10), at(12), 2),
        ("Dune", "🙂 Positive", at(0), at(10), 2),
        ("Dune", "🙂 Positive", at(12), None, 1),
    ]


def test_recent_top_words_use_windows_less_than_five_minutes_old(report):
    counts = [(0, "old", 9), (1, "bb", 2), (2, "aa", 2), (1, "aa", 2), (5, "about", 7)]
    expected = [(1, "aa", at(1), 2), (2, "aa", at(2), 2), (3, "bb", at(1), 2)]
    assert report("recent_top_words", **folder("trends", counts)) == expected


def test_peak_is_earliest_window_with_highest_current_count(report):
    files = [(0, "aa", 9), (2, "aa", 3), (1, "aa", 3), (0, "bb", 3)], [(0, "aa", 1)]
    assert report("top_distinct_words", **folder("trends", *files)) == [
        (1, "aa", 3, at(1)),
        (2, "bb", 3, at(0)),
    ]


def test_backfill_is_flagged_only_when_count_decreases(report):
    files = (
        [(0, "aa", 9), (0, "bb", 1), (1, "aa", 2)],
        [(0, "aa", 4), (0, "bb", 2), (1, "aa", 2)],
        [(1, "aa", None)],
    )
    assert report("audit_trend_windows", **folder("trends", *files)) == [
        (at(0), at(100), at(101), 2, 6, 1, 5, True),
        (at(1), at(100), at(101), 1, 2, 0, 0, False),
    ]


def test_file_without_current_rows_is_removable(report):
    files = (
        [(0, "aa", 1)] * 2 + [(0, None, 1)],
        [(0, "aa", 1), (0, "bb", 2)],
        [(0, "aa", 0), (0, "bb", None)],
        [],
    )
    expected = [(0, 3, 0, True), (1, 2, 1, False), (2, 2, 1, False), (3, 0, 0, True)]
    assert report("superseded_sink_files", **folder("trends", *files)) == expected


def test_gap_over_one_minute_is_flagged_but_does_not_reset_smoothing(report):
    tables = folder(
        "sentiment",
        [(0, "Dune", 1.0), (1, "Dune", 0.0), (3, "Dune", -1.0), (3, "Dune", 0.5)],
    )
    expected = [(1.0, 1, None, False), (0.0, 2, -1.0, False), (0.5, 3, 0.5, True)]
    assert [row[2:] for row in report("sentiment_timeline", **tables)] == expected
    assert [row[3] for row in report("smoothed_book_sentiment", **tables)] == approx(
        [1, 0.7, 0.15 + 0.49]
    )


def test_labels_use_inclusive_lower_bounds_on_unrounded_scores(report):
    means = [0.6, 0.599, 0.3, 0.299, -0.3, -0.301, -0.6, -0.601]
    tables = folder(
        "sentiment", [(int(i == 0), f"b{i}", mean) for i, mean in enumerate(means)]
    )
    assert report("sentiment_label_mix", **tables) == [
        (at(0), 7, 0, 2, 2, 2, 1),
        (at(1), 1, 1, 0, 0, 0, 0),
    ]
    assert report("latest_sentiment_per_book", **tables)[:2] == [
        ("b0", at(1), 0.6, True, "0.60", "😊 Very Positive", "#43a047"),
        ("b1", at(0), 0.599, False, "0.60", "🙂 Positive", "#66bb6a"),
    ]


def test_offset_gaps_and_load_are_reported_per_partition(report):
    records = [
        (0, 62, 0, b"abc"),
        (0, 63, 0.5, None),
        (0, 65, 1, b"a"),
        (1, 500, 0, b""),
    ]
    rows = [
        (i, "t", *position, None, body, at(0), at(minute))
        for i, (*position, minute, body) in enumerate(records)
    ]
    assert report("lost_offset_ranges", review_messages=rows) == [
        (0, 64, 64, 1, at(0.5), at(1))
    ]
    assert report("topic_partition_load", review_messages=rows) == [
        (at(0), 0, 2, 3, 63, approx(2 / 3)),
        (at(0), 1, 1, 0, 500, approx(1 / 3)),
        (at(1), 0, 1, 1, 65, 1.0),
    ]


def test_word_frequencies_keep_punctuation_and_use_short_stop_word_list(report):
    reviews = [(0, "About ABOUT the 📚"), (0, "about the,", None)]
    assert report("word_frequencies", **topic(*reviews)) == [
        ("about", 3, 2, 1, 0.75),
        ("the,", 1, 1, 0, 0.25),
    ]


def test_rollup_mean_is_weighted_by_review_count(report):
    rows = report(
        "book_sentiment_rollup",
        **topic((0, "great"), (0.5, "good"), (59, "plain"), (60, "awful")),
    )
    assert [row[:2] + row[3:] for row in rows if row[0] != "minute"] == [
        ("day", at(-120), 4, 0.5, 0.125),
        ("hour", at(0), 3, 1.5, 0.5),
        ("hour", at(60), 1, -1.0, -1.0),
    ]


def test_publish_progress_flags_multiples_of_one_thousand(report):
    rows = report("publish_progress", **export(*[(None, None, None)] * 1001))
    assert rows[3:] == [
        (4, 600, 799, 200, 800, False),
        (5, 800, 999, 200, 1000, True),
        (6, 1000, 1000, 1, 1001, False),
    ]


def test_pagerank_matches_closed_form_after_twenty_iterations(report):
    # The hub's score follows h = 0.15 + 0.85 * (3 - h), which oscillates as it converges to 2.7 / 1.85.
    hub_score = 2.7 / 1.85 + (1 - 2.7 / 1.85) * 0.85**20
    expected = [
        ("aa", 1, approx((3 - hub_score) / 2)),
        ("bb", 1, approx((3 - hub_score) / 2)),
        ("hub", 2, approx(hub_score)),
    ]
    assert (
        report("keyword_graph_rank", **topic((0, "aa the hub hub bb"), (0, "alone")))
        == expected
    )


def test_propagated_polarity_is_weighted_mean_of_linked_words(report):
    texts = [
        "great and zesty",
        "Zesty, and great!",
        "zesty and bad",
        "very and zesty",
        "zesty and zesty",
    ]
    assert report(
        "propagate_lexicon", **export(*((5, None, text) for text in texts))
    ) == [("zesty", 3, approx(0.5))]


def test_learned_polarity_requires_ten_non_neutral_reviews(report):
    records = [(4, None, "good good rare")] * 7 + [(2, None, "good rare")] * 2
    records += [(1, None, "good"), (3, None, "rare"), (5, None, "....")] + [
        (1, None, "the x")
    ] * 5
    assert report("learn_word_polarity", **export(*records)) == [
        ("good", 7, 3, approx((0.8 - 0.4) / 1.2), 0.5)
    ]


def test_live_top_words_use_latest_peak_in_last_five_minutes(report):
    reviews = [(0, "old old old"), (1, "bb bb"), (3, "aa aa"), (5, "aa")]
    assert report("live_top_words_stream", **topic(*reviews)) == [
        (1, "aa", 2, at(3)),
        (2, "bb", 2, at(1)),
    ]


def test_latest_review_is_selected_by_sent_time_then_message_order(report):
    reviews = [(5, "great"), (5, "good"), (0, "plain"), (9, "bad")]
    assert report("book_running_sentiment_stream", **topic(*reviews)) == [
        ("Dune", 3, 0.5, at(5), 0.5)
    ]


def test_review_file_audit_validates_each_csv_record(report):
    csv_text = ' Title ,review/text\r\nshort\r\n\r\na,"b,\nc"\r\ntoo,long,'
    files = [
        (i, f"{i}.csv", text)
        for i, text in enumerate([csv_text, csv_text, "title,review/text\na,b", ""])
    ]
    assert report("audit_review_files", review_files=files) == [
        (0, "ok", 3, 1, 1, 2, None),
        (1, "ok", 3, 1, 1, 2, 0),
        (2, "missing_column", 1, 0, 0, 0, None),
        (3, "empty", 0, 0, 0, 0, None),
    ]
