"""Tests for the toxicity, language and quality classifiers on held-out rows. Insults and languages are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfpulse.llm import language, quality, reports, toxicity
from shelfpulse.llm.training import labelled_sample
from shelfpulse.storage.parquet import create_local_df
from tests.llm.support import documents, collect_ordered_values, random_text
from tests.support import collect_sorted_rows

SYLLABLES = {
    "north": "ka lo mi ren tu sha vo nel",
    "south": "que ci ón ar es do ña lo",
    "west": "th er an wh ing ou",
}


def recall_per_class(spark, data_dir, report, label_col):
    labels = reports.read_table(spark, data_dir, "labels")
    held_out = report(spark, data_dir).where("held_out").join(labels, "doc_id")
    return dict(
        held_out.groupBy(label_col)
        .agg(F.avg((F.col("predicted") == F.col(label_col)).cast("int")))
        .collect()
    )


def test_toxicity_recall_on_held_out_documents(spark, data_root):
    recall = recall_per_class(
        spark, str(data_root / "sf0.1"), reports.toxicity_scores, "toxic"
    )
    assert recall[1] > 0.9 and recall[0] > 0.99


def test_quality_recall_on_held_out_documents(spark, medium_dir):
    recall = recall_per_class(spark, medium_dir, reports.quality_scores, "quality")
    assert recall[0] > 0.9 and recall[1] > 0.98


def test_held_out_languages_are_identified_and_accepted(spark, medium_dir):
    predictions = reports.document_languages(spark, medium_dir).where("held_out")
    rows = predictions.join(
        reports.read_documents(spark, medium_dir), "doc_id"
    ).collect()
    assert np.mean([row.lang == row.lang_pred and row.accepted for row in rows]) > 0.99


@pytest.mark.parametrize(
    "report",
    [reports.toxicity_scores, reports.quality_scores, reports.document_languages],
)
def test_scores_are_independent_of_held_out_labels_and_row_order(
    spark, small_dir, tmp_path, report
):
    expected = collect_sorted_rows(report(spark, small_dir))
    is_held_out = F.col("doc_id").isin([row[0] for row in expected if row[1]])
    overrides = {
        "labels": {"toxic": 1, "quality": 0},
        "documents": {"lang": "xx", "source": "xx"},
    }
    for name, values in overrides.items():
        columns = {
            column: F.when(is_held_out, value).otherwise(F.col(column))
            for column, value in values.items()
        }
        table = reports.read_table(spark, small_dir, name).withColumns(columns)
        table.repartition(5).write.parquet(f"{tmp_path}/{name}.parquet")
    assert collect_sorted_rows(report(spark, str(tmp_path))) == expected


def test_labelled_sample_is_bounded_balanced_and_deduplicated(spark):
    docs = spark.range(6000).selectExpr(
        "id AS doc_id", "if(id < 10, 'copy', string(id)) AS text"
    )
    labels = docs.selectExpr(
        "doc_id", "CASE WHEN doc_id < 20 THEN 1 WHEN doc_id < 5000 THEN 0 END AS mark"
    )
    sample = labelled_sample(
        docs.union(docs), labels.union(labels), "mark", 100, "text"
    )
    assert collect_sorted_rows(sample.groupBy("label").count()) == [(0, 50), (1, 11)]


def test_toxicity_flags_insults_at_any_position_but_not_long_clean_text(spark):
    rng = random.Random(1)
    texts = [
        f"{random_text(rng, 30)} {'grubwit ' * (n % 4 == 0)}{random_text(rng, 30)}"
        for n in range(200)
    ]
    docs = documents(spark, texts)
    model = toxicity.fit_toxicity(
        docs, docs.selectExpr("doc_id", "int(doc_id % 4 = 0) AS toxic")
    )
    long_text = random_text(rng, 30_000)
    eval_texts = [
        "You GRUBWIT!",
        "grubwits",
        long_text + " grubwit" * 300,
        long_text,
        "",
        None,
    ]
    scores = collect_ordered_values(
        toxicity.score_toxicity(documents(spark, eval_texts), model), "toxicity"
    )
    assert [score >= toxicity.TOXICITY_THRESHOLD for score in scores] == [
        True,
        True,
        True,
        False,
        False,
        False,
    ]


@pytest.fixture(scope="module")
def language_model(spark):
    rng = random.Random(2)
    rows = [
        (n, random_text(rng, 60, SYLLABLES[lang]), lang)
        for n, lang in enumerate([*SYLLABLES] * 70)
    ]
    rows += [
        (900, None, "ghost"),
        (901, "123", "ghost"),
        (902, "unlabelled", None),
        (None, "nameless", "ghost"),
    ]
    return language.fit_language_model(
        create_local_df(spark, rows, "doc_id bigint, text string, lang string")
    )


def test_unknown_languages_and_texts_without_letters_are_rejected(
    spark, language_model
):
    known_lang_text = random_text(random.Random(3), 20, SYLLABLES["south"])
    texts = [
        known_lang_text,
        "Это совсем другой язык и другое письмо",
        "zyx pfj bzyg jyp fzb gyj",
        "12 + 3 📚",
        "",
        None,
    ]
    rows = sorted(
        language.identify_language(documents(spark, texts), language_model).collect()
    )
    assert [row.language_accepted for row in rows] == [True] + [False] * 5
    assert rows[0].language == "south" and {row.language for row in rows[:3]} <= set(
        SYLLABLES
    )
    assert {(row.language, row.language_score) for row in rows[3:]} == {("und", 0.0)}


def test_language_scores_are_calibrated(spark, language_model):
    rng = random.Random(4)
    true_langs = [*SYLLABLES] * 200
    docs = documents(
        spark, [random_text(rng, 2, SYLLABLES[lang]) for lang in true_langs]
    )
    rows = sorted(language.identify_language(docs, language_model).collect())
    accuracy = np.mean(
        [row.language == lang for row, lang in zip(rows, true_langs, strict=True)]
    )
    assert np.mean([row.language_score for row in rows]) == pytest.approx(
        accuracy, abs=0.03
    )


def test_knn_vote_is_weighted_by_similarity_and_includes_ties():
    vectors = np.array([[1.0, 0], [0.75, 0.66], [0.75, -0.66], [0.5, 0.87]])
    model = quality.QualityModel(
        np.eye(2), vectors, np.array([1, 0, 0, 1]), neighbours=2
    )
    expected = 1 / (1 + 2 * 0.75**quality.SIMILARITY_POWER)
    assert model.vote(np.array([[1.0, 0], [-1.0, 0], [0, 0]])) == pytest.approx(
        [expected, 0, 0]
    )


@pytest.mark.parametrize("label", [None, 0, 1])
def test_classifiers_handle_single_class_or_all_null_labels(spark, label):
    docs = documents(spark, ["some words", "other words", None])
    labels = docs.select(
        "doc_id",
        *(F.lit(label).cast("int").alias(name) for name in ("toxic", "quality")),
    )
    scored_df = quality.score_quality(docs, quality.fit_quality(docs, labels))
    assert collect_ordered_values(scored_df, "quality_score") == [
        label or 0,
        label or 0,
        0,
    ]
    scores = collect_ordered_values(
        toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)), "toxicity"
    )
    assert all(0 < score < (1 if label else 0.5) for score in scores)
