"""Tests for trained models, evaluated on held-out rows and synthetic data with known structure."""

import importlib
import itertools
import json
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from shelfpulse.functions.times import TREND_WINDOWS
from shelfpulse.jobs.learn_lexicon import learn_lexicon
from shelfpulse.models import rating_models, similar_words
from shelfpulse.models.custom_scorer import make_function_scorer
from shelfpulse.models.neighbours import DIMENSIONS, SearchConfig, find_nearest_words
from shelfpulse.models.topics import compute_topic_shares
from shelfpulse.plans import scores, sentiment_streams, words
from shelfpulse.plans.scores_sql import BOOK_SENTIMENT_WINDOWS
from shelfpulse.sources.tables import Tables
from shelfpulse.sources.word_lists import load_lexicon
from shelfpulse.storage.parquet import create_local_df
from shelfpulse.storage.scratch import materialize
from tests.support import (
    at,
    create_reviews_df,
    collect_sorted_rows,
    run_sql,
    write_tables,
)

THEMES = {
    "sea": "ship sail harbor anchor wave mast".split(),
    "food": "oven flour sauce broth dough salt".split(),
}
EDGE_CASE_TEXTS = [None, "", "    ", "📚 1984"]


def area_under_roc(predictions):
    positive, negative = (
        [row.probability for row in predictions if row.is_positive == label]
        for label in (True, False)
    )
    return (np.sign(np.subtract.outer(positive, negative)).mean() + 1) / 2


def test_classifier_has_high_auc_on_held_out_reviews(spark, medium_dir):
    predictions = scores.train_sentiment_classifier(spark, medium_dir).collect()
    held_out_sql = """
        SELECT row_id, stars > 3 AS is_positive FROM review_rows
        WHERE length(review_text) > 3 AND stars IN (1, 2, 4, 5) AND row_id % 5 = 0 ORDER BY row_id"""
    expected = [
        tuple(row.values()) for row in run_sql(medium_dir, held_out_sql).to_pylist()
    ]
    assert sorted(row[:2] for row in predictions) == expected
    assert all(
        0 <= row.probability <= 1 and row.predicted == (row.probability >= 0.5)
        for row in predictions
    )
    assert area_under_roc(predictions) > 0.8


def test_builtin_scorer_assigns_expected_polarity_to_simple_phrases(spark, tmp_path):
    signs = {
        "    ": 0,
        "!!!!": 0,
        "the and of": 0,
        "Good": 1,
        " GREAT book! ": 1,
        "boring": -1,
        "wasn't good": -1,
    }
    rows = [
        (row_id, None, None, None, None, None, text)
        for row_id, text in enumerate([*signs, "bad", None])
    ]
    scored = collect_sorted_rows(
        scores.builtin_review_sentiment(spark, write_tables(tmp_path, review_rows=rows))
    )
    assert [np.sign(sentiment) for *_, sentiment in scored] == list(signs.values())


def test_builtin_scorer_agrees_with_star_ratings(spark, medium_dir):
    rated_df = scores.builtin_review_sentiment(spark, medium_dir).where(
        "stars IN (1, 2, 4, 5)"
    )
    assert (
        area_under_roc(
            rated_df.selectExpr(
                "sentiment AS probability", "stars > 3 AS is_positive"
            ).collect()
        )
        > 0.75
    )


def test_saved_classifier_ignores_held_out_labels_and_is_case_insensitive(
    spark, small_dir, tmp_path
):
    export_df = Tables(spark, small_dir).read("review_rows")
    flipped_df = export_df.withColumn(
        "stars", F.expr("if(row_id % 5 = 0, 6 - stars, stars)")
    )
    reviews_df = create_reviews_df(
        spark, ["A great Straße", "A GREAT STRASSE", "neverseenword", "📚📚📚📚"]
    )
    probabilities = []
    for name, df in (("true", export_df), ("flipped", flipped_df)):
        predictions = rating_models.train_classifier(df, f"{tmp_path}/{name}").collect()
        metrics = json.loads((tmp_path / name / "quality.json").read_text())
        assert metrics["area_under_roc"] == pytest.approx(area_under_roc(predictions))
        model = PipelineModel.load(f"{tmp_path}/{name}/model")
        probabilities.append(
            [
                row.probability
                for row in rating_models.classify(model, reviews_df).collect()
            ]
        )
    assert probabilities[0] == pytest.approx(probabilities[1])
    assert probabilities[0][0] == probabilities[0][1]


def test_model_scores_correlate_with_lexicon_scores(spark, medium_dir):
    model_rows = collect_sorted_rows(
        sentiment_streams.model_sentiment_stream(spark, medium_dir)
    )
    lexicon_rows = sorted(
        tuple(row.values())
        for row in run_sql(medium_dir, BOOK_SENTIMENT_WINDOWS).to_pylist()
    )
    assert [row[:3] for row in model_rows] == [row[:3] for row in lexicon_rows]
    means = np.array([[row[3] for row in rows] for rows in (model_rows, lexicon_rows)])
    assert np.abs(means).max() <= 1 and np.corrcoef(means)[0, 1] > 0.5


def test_saved_scorer_is_reused_without_retraining(spark, awkward_dir, tmp_path):
    export_df = Tables(spark, awkward_dir).read("review_rows")
    reviews_df = create_reviews_df(spark, ["not good", "sand worm", *EDGE_CASE_TEXTS])
    trained_scorer = rating_models.load_or_train_rating_scorer(export_df, str(tmp_path))
    loaded_scorer = rating_models.load_or_train_rating_scorer(
        export_df.limit(0), str(tmp_path)
    )
    assert collect_sorted_rows(trained_scorer(reviews_df)) == collect_sorted_rows(
        loaded_scorer(reviews_df)
    )
    assert trained_scorer(reviews_df).dropna().count() == 4


def test_learned_lexicon_agrees_with_reference_lexicon(spark, medium_dir, tmp_path):
    tables = Tables(spark, medium_dir)
    learn_lexicon(
        tables.read("review_rows"), tables.stop_words().full, f"{tmp_path}/lexicon"
    )
    learned = load_lexicon(spark.read.parquet(f"{tmp_path}/lexicon")).polarities
    reference = tables.lexicon().polarities
    same_sign = [
        learned[word] * value > 0
        for word, value in reference.items()
        if abs(value) >= 0.5 and word in learned
    ]
    assert np.mean(same_sign) > 0.9


def test_topic_model_recovers_synthetic_topics_and_shares_over_time(spark):
    rng = random.Random(8)
    schedule = (
        [(0, "sea")] * 90
        + [(0, "food")] * 30
        + [(10, "sea")] * 30
        + [(10, "food")] * 90
    )
    rows = [
        (at(minute), " ".join(["The", *rng.sample(THEMES[theme], 4)]))
        for minute, theme in schedule
    ]
    reviews_df = create_local_df(
        spark,
        rows + [(at(20), text) for text in EDGE_CASE_TEXTS],
        "sent_at timestamp_ntz, review string",
    )
    shares = compute_topic_shares(reviews_df, {"the"}, topics=2).collect()
    assert sorted(row for row in shares if row.topic is None) == [
        (at(start), None, None, 3, 1) for start in (19, 20)
    ]
    shares = [row for row in shares if row.topic is not None]

    theme_by_terms = {frozenset(terms): theme for theme, terms in THEMES.items()}
    actual = {
        (
            row.window_start,
            theme_by_terms[frozenset(row.leading_words.split()[:6])],
        ): row.share
        for row in shares
    }
    assert len(actual) == 8
    assert [actual[at(0), "sea"], actual[at(10), "sea"]] == pytest.approx(
        [0.75, 0.25], abs=0.08
    )


def test_topic_model_detects_topic_outside_top_20k_terms(spark):
    rng = random.Random(10)
    terms = [
        "".join(letters) for letters in itertools.product("abcdefghijklmn", repeat=4)
    ]
    rows = []
    for minute, vocabulary, frequency in (
        (0, terms[:20_400], 8),
        (10, [f"z{term}" for term in terms[:600]], 6),
    ):
        for _ in range(frequency):
            shuffled = rng.sample(vocabulary, len(vocabulary))
            rows += [
                (at(minute), " ".join(shuffled[start : start + 300]))
                for start in range(0, len(shuffled), 300)
            ]
    shares = compute_topic_shares(
        create_local_df(spark, rows, "sent_at timestamp_ntz, review string"), []
    ).collect()
    window_rows = [row for row in shares if row.window_start == at(10)]
    top_row = max(window_rows, key=lambda row: row.share)
    assert (
        sum(row.reviews for row in window_rows) == pytest.approx(12)
        and top_row.topic is not None
        and top_row.share > 0.9
    )


def test_topic_shares_account_for_all_reviews_in_each_window(spark, small_dir):
    totals_df = (
        words.review_topics(spark, small_dir)
        .groupBy("window_start")
        .agg(F.sum("reviews"), F.sum("share"))
    )
    reviews_df = Tables(spark, small_dir).reviews().dropna(subset="review")
    expected = collect_sorted_rows(
        reviews_df.groupBy(TREND_WINDOWS.of("sent_at").start).count()
    )
    assert (
        collect_sorted_rows(totals_df)
        == [
            (start, pytest.approx(count), pytest.approx(1)) for start, count in expected
        ]
        != []
    )


def test_words_with_same_context_are_nearest_neighbours(spark):
    rng = random.Random(9)
    templates = {"sea": "we saw the {} at dawn", "food": "stir some {} into it"}
    texts = [
        templates[theme].format(rng.choice(THEMES[theme])) for theme in [*THEMES] * 150
    ]
    stop_words = " ".join(templates.values()).split()
    vectors_df = similar_words.build_word_vectors(
        create_reviews_df(spark, texts + EDGE_CASE_TEXTS), stop_words
    )
    neighbours = defaultdict(set)
    for row in find_nearest_words(vectors_df, count=5).collect():
        neighbours[row.word].add(row.similar_word)
    assert neighbours == {
        word: set(terms) - {word} for terms in THEMES.values() for word in terms
    }


def test_nearest_words_match_brute_force_search(spark):
    matrix = np.random.default_rng(1).normal(size=(40, 6))
    rows = [(f"w{i}", list(enumerate(vector))) for i, vector in enumerate(matrix)]
    nearest_df = find_nearest_words(
        create_local_df(spark, rows, "word string, vector map<int, float>"), count=3
    )
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    expected = [
        (f"w{i}", rank, f"w{j}", pytest.approx(similarities[j], abs=1e-5))
        for i, similarities in enumerate(unit_vectors @ unit_vectors.T)
        for rank, j in enumerate(np.argsort(-similarities)[1:4], 1)
    ]
    assert collect_sorted_rows(nearest_df) == sorted(expected, key=lambda row: row[:2])


def clustered_vectors(spark):
    """Return tightly clustered vectors (a third in one cluster) and each word's exact top 3 neighbours."""
    rng = np.random.default_rng(2)
    cluster_ids = np.concatenate([np.zeros(200, int), rng.integers(1, 25, 400)])
    matrix = rng.normal(size=(25, 12))[cluster_ids] + 0.3 * rng.normal(size=(600, 12))
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    nearest = np.argsort(-unit_vectors @ unit_vectors.T, axis=1)[:, 1:4]
    rows = [(f"w{i}", list(enumerate(vector))) for i, vector in enumerate(matrix)]
    vectors_df = create_local_df(
        spark, [*rows, ("blank", [])], "word string, vector map<int, float>"
    )
    return vectors_df, {
        (f"w{i}", f"w{j}") for i, neighbours in enumerate(nearest) for j in neighbours
    }


@pytest.mark.parametrize(
    ("search", "recall"),
    [
        (SearchConfig(reach=5, block_words=100), 1),
        (SearchConfig(reach=0.8, block_words=20), 0.95),
    ],
    ids=["all cells", "four cells"],
)
def test_partitioned_search_meets_recall_target(spark, search, recall):
    vectors_df, expected = clustered_vectors(spark)
    actual = collect_sorted_rows(
        find_nearest_words(vectors_df, 3, search), "word", "similar_word"
    )
    assert len(actual) == len(set(actual)) == 3 * 601
    assert len(expected.intersection(actual)) >= recall * len(expected)


def test_recall_against_brute_force_on_large_vocabulary(spark):
    rng = np.random.default_rng(3)
    matrix = rng.normal(size=(300, 24))[rng.integers(0, 300, 17_000)] + rng.normal(
        size=(17_000, 24)
    )
    rows = [
        (f"{i}", list(enumerate(vector))) for i, vector in enumerate(matrix.tolist())
    ]
    actual = find_nearest_words(
        create_local_df(spark, rows, "word string, vector map<int, float>")
    ).toArrow()
    unit_vectors = (matrix / np.linalg.norm(matrix, axis=1, keepdims=True)).astype(
        np.float32
    )
    top_10_cutoffs = np.concatenate(
        [
            np.partition(chunk @ unit_vectors.T, -11)[:, -11]
            for chunk in np.split(unit_vectors, 17)
        ]
    )
    assert actual.num_rows == 170_000
    assert (
        np.mean(
            actual["similarity"].to_numpy()
            >= top_10_cutoffs[actual["word"].cast("int32")] - 1e-5
        )
        > 0.95
    )


def test_recall_against_brute_force_on_review_vectors(spark, medium_dir):
    tables = Tables(spark, medium_dir)
    reviews_df = tables.read_texts("review_rows").selectExpr("review_text AS review")
    vectors_df = materialize(
        similar_words.build_word_vectors(reviews_df, tables.stop_words().full)
    )
    vector_by_word = dict(vectors_df.collect())
    matrix = np.array(
        [
            [vector.get(n, 0) for n in range(DIMENSIONS)]
            for vector in vector_by_word.values()
        ],
        np.float32,
    )
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    top_10_cutoffs = dict(
        zip(
            vector_by_word,
            np.partition(unit_vectors @ unit_vectors.T, -11)[:, -11],
            strict=True,
        )
    )
    hits = sum(
        row.similarity >= top_10_cutoffs[row.word] - 1e-5
        for row in find_nearest_words(vectors_df).collect()
    )
    assert hits >= 0.9 * 10 * len(vector_by_word)


def test_function_scorer_trims_reviews_and_scores_failures_as_neutral(spark):
    def get_polarity(review):
        return {"good": 0.5, "\tgood": 0.25, "vague": None, "wild": float("nan")}[
            review
        ]

    reviews_df = create_reviews_df(
        spark, [" good ", "good", "\tgood", "vague", "wild", "unknown", "bad", None]
    )
    scored = collect_sorted_rows(
        make_function_scorer(get_polarity)(reviews_df), "message_id", "sentiment"
    )
    assert scored == list(enumerate([0.5, 0.5, 0.25, 0.0, 0.0, 0.0]))


def test_function_scorer_raises_on_missing_dependency(spark):
    scorer = make_function_scorer(
        lambda review: importlib.import_module("no_such_scorer").score(review)
    )
    with pytest.raises(PythonException, match="no_such_scorer"):
        scorer(create_reviews_df(spark, ["good"])).collect()


def test_neighbours_of_sentiment_words_are_mostly_in_lexicon(spark, medium_dir):
    polarities = Tables(spark, medium_dir).lexicon().polarities
    nearest_df = words.similar_words(spark, medium_dir).where(
        F.col("word").isin("good", "great", "boring", "awful")
    )
    assert (
        np.mean([row.similar_word in polarities for row in nearest_df.collect()]) > 0.7
    )


def test_book_aspect_terms_are_neighbours(spark, medium_dir):
    nearest_df = words.similar_words(spark, medium_dir).where(F.col("word") == "plot")
    assert {"writing", "ending", "characters"} <= {
        row.similar_word for row in nearest_df.collect()
    }
