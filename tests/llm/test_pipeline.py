"""Tests for the pipeline stages from raw documents to packed sequences. Injected documents are synthetic."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shelfpulse.llm import reports
from shelfpulse.storage.parquet import create_local_df
from shelfpulse.storage.scratch import materialize
from tests.llm.support import EDGE_CASE_TEXTS
from tests.support import collect_sorted_rows
from tests.test_task_failures import fail_first_attempt

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
CONFLICTING_COLUMNS = (
    "doc",
    "quality_score",
    "language",
    "language_accepted",
    "kept",
    "stays",
    "pii_spans",
    "length",
    "offset",
)


def test_each_stage_produces_expected_output_despite_task_failures(spark, medium_dir):
    labelled_df = reports.read_documents(spark, medium_dir).join(
        reports.read_table(spark, medium_dir, "labels"), "doc_id"
    )
    high_quality_df = labelled_df.where(
        "quality = 1 AND n_chars BETWEEN 1500 AND 3000 AND text NOT RLIKE '[0-9]'"
    )
    (_, base_text), *_, (_, other_text) = collect_sorted_rows(
        high_quality_df, "doc_id", "text"
    )
    cyrillic_text = base_text.translate(
        str.maketrans("abcdefghilmnorstuw", "абцдефгхилмнорстув")
    )
    texts = [
        base_text,
        other_text + " Call +1 (212) 555-0147.",
        "!! ".join(base_text.upper().split()),
        cyrillic_text,
        base_text + " The end.",
    ]
    docs_df = create_local_df(
        spark,
        [(n, text, "en", "web", len(text)) for n, text in enumerate(texts)],
        DOCUMENT_SCHEMA,
    )

    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        outputs[name] = docs_df = materialize(
            stage(spark, fail_first_attempt(docs_df), medium_dir)
        )
    ids_per_stage = [
        [doc_id for (doc_id,) in collect_sorted_rows(output_df, "doc_id")]
        for output_df in outputs.values()
    ]
    assert ids_per_stage == [[0, 1, 3, 4], [0, 1, 4], [0, 1], [0, 1], [0, 1]]
    unchanged_row, redacted_row = collect_sorted_rows(outputs["pii"])
    assert unchanged_row == (0, base_text, "en", "web", len(base_text))
    assert (
        redacted_row[1].startswith(other_text)
        and "555-0147" not in redacted_row[1]
        and redacted_row[4] == len(redacted_row[1])
    )
    assert collect_sorted_rows(outputs["packing"]) == collect_sorted_rows(
        reports.packing_plan(outputs["pii"])
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_conflicting_columns(
    spark, small_dir, name, stage
):
    rows = [
        (n, text, None, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)
    ] * 2 + [(None, None, None, None, None)]
    docs_df = create_local_df(spark, rows, DOCUMENT_SCHEMA).withColumns(
        {column: F.lit("own") for column in CONFLICTING_COLUMNS}
    )
    result_df = stage(spark, docs_df, small_dir)
    if name == "packing":
        assert collect_sorted_rows(
            result_df.where("piece = 0"), "doc_id"
        ) == collect_sorted_rows(docs_df, "doc_id")
        return
    input_rows = collect_sorted_rows(docs_df)
    output_rows = collect_sorted_rows(result_df)
    assert result_df.dtypes == docs_df.dtypes and set(output_rows) <= set(input_rows)
    if name in ("quality", "language"):
        assert all(row[1].strip() for row in output_rows)
    else:
        assert output_rows == (input_rows if name == "pii" else input_rows[::2])


def test_full_run_keeps_high_quality_originals_and_drops_low_quality_documents(
    spark, small_dir
):
    packed_ids = {
        doc_id
        for (doc_id,) in collect_sorted_rows(
            corpus_pipeline.run(spark, small_dir), "doc_id"
        )
    }
    components_df = reports.duplicate_components(spark, small_dir)
    labels_df = reports.read_table(spark, small_dir, "labels").join(
        components_df, "doc_id"
    )
    for row in labels_df.where("kept OR quality = 0").collect():
        assert (row.doc_id in packed_ids) == (row.quality == 1)


def test_empty_tables_produce_empty_output(spark, small_dir, tmp_path):
    for name in ("documents", "labels"):
        reports.read_table(spark, small_dir, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
    assert reports.toxicity_scores(spark, str(tmp_path)).collect() == []
