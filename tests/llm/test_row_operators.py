"""Contract tests shared by all row-wise operators."""

import random

import pytest
from pyspark.sql import functions as F

from shelfpulse.llm import byte_bpe, language, quality, reports, toxicity
from shelfpulse.llm.fingerprints import fingerprint
from shelfpulse.llm.token_counts import count_tokens
from shelfpulse.llm.tokenizer import resolve_tokenizer_path
from tests.llm.support import EDGE_CASE_TEXTS, documents, random_text
from tests.support import get_physical_plan, collect_sorted_rows

TOKENIZER = resolve_tokenizer_path(reports.TOKENIZER)
# Maps each operator to a function that builds its extra arguments from labelled documents.
OPERATORS = {
    count_tokens: lambda docs_df: [TOKENIZER],
    byte_bpe.encode: lambda docs_df: [TOKENIZER],
    fingerprint: lambda docs_df: [],
    toxicity.score_toxicity: lambda docs_df: [
        toxicity.fit_toxicity(docs_df, docs_df, "label")
    ],
    quality.score_quality: lambda docs_df: [
        quality.fit_quality(docs_df, docs_df, "label")
    ],
    language.identify_language: lambda docs_df: [
        language.fit_language_model(docs_df, "lang")
    ],
}


@pytest.fixture(
    scope="module", params=OPERATORS, ids=lambda function: function.__name__
)
def operator(request, spark):
    rng = random.Random(0)
    texts = [
        random_text(rng, 20, "long and winding" if n % 2 else "ka lo mi!")
        for n in range(20)
    ] + EDGE_CASE_TEXTS
    labelled_df = documents(spark, texts).selectExpr(
        "*", "doc_id % 2 AS label", "string(doc_id % 2) AS lang"
    )
    extra_args = OPERATORS[request.param](labelled_df)
    return lambda docs_df: request.param(docs_df, *extra_args)


def test_result_depends_only_on_text_and_null_is_treated_as_empty(spark, operator):
    texts = EDGE_CASE_TEXTS + EDGE_CASE_TEXTS[::-1]
    results = [
        row[2:]
        for row in collect_sorted_rows(operator(documents(spark, texts).coalesce(2)))
    ]
    assert results == results[::-1] and len(results) == len(texts)
    assert results[0] == results[1] and None not in results[0]


def test_preserves_duplicate_rows_and_extra_columns_and_overwrites_output_columns(
    spark, operator
):
    docs_df = documents(spark, ["long and winding"])
    baseline_df = operator(docs_df)
    column_names = ["doc_id", "fields", "label", "a.b", *baseline_df.columns[2:]]
    result_df = operator(
        docs_df.union(docs_df).withColumns(
            {name: F.lit(None).cast("int") for name in column_names}
        )
    )
    assert (
        collect_sorted_rows(result_df)
        == [
            (
                None,
                "long and winding",
                None,
                None,
                None,
                *collect_sorted_rows(baseline_df)[0][2:],
            )
        ]
        * 2
    )


def test_handles_empty_input_and_does_not_shuffle(spark, operator):
    assert operator(documents(spark, [])).collect() == []
    assert "Exchange" not in get_physical_plan(operator(documents(spark, ["text"])))


def test_invalid_utf8_is_read_as_replacement_character(spark, operator):
    # The malformed text is synthetic test data.
    docs_df = spark.sql(
        "SELECT 0 AS doc_id, explode(array(string(x'61ff62'), 'a�b')) AS text"
    )
    malformed_row, replacement_row = operator(docs_df).drop("text").collect()
    assert malformed_row == replacement_row
