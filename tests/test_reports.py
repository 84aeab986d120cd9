"""Tests comparing each deterministic report with its DuckDB reference query."""

import importlib

import pytest

from shelfpulse.plans.catalog import all_reports
from tests.support import assert_same_rows, run_sql

REPORTS = all_reports()
STATEMENTS = {
    name: statement
    for name, report in REPORTS.items()
    if (
        statement := getattr(
            importlib.import_module(f"{report.__module__}_sql"), name.upper(), None
        )
    )
}
EMPTY_INPUT_ROW_COUNTS = {
    "sentiment_dashboard_refresh": 1,
    "sentiment_job_to_dashboard": 1,
    "watermark_delay_loss": 7,
}
REPORTS_REQUIRING_TRAINING_DATA = {
    "train_sentiment_classifier",
    "model_sentiment_stream",
}


@pytest.mark.parametrize("name", STATEMENTS)
def test_report_matches_reference_sql_on_sample_tables(spark, small_dir, name):
    assert_same_rows(
        REPORTS[name](spark, small_dir).toArrow(), run_sql(small_dir, STATEMENTS[name])
    )


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize("name", STATEMENTS)
def test_report_matches_reference_sql_on_edge_cases_with_shuffle_joins(
    spark, awkward_dir, name
):
    expected = run_sql(awkward_dir, STATEMENTS[name])
    assert expected.num_rows
    assert_same_rows(REPORTS[name](spark, awkward_dir).toArrow(), expected)


@pytest.mark.parametrize(
    "name", sorted(REPORTS.keys() - REPORTS_REQUIRING_TRAINING_DATA)
)
def test_report_row_count_on_empty_tables(spark, empty_dir, name):
    assert len(REPORTS[name](spark, empty_dir).collect()) == EMPTY_INPUT_ROW_COUNTS.get(
        name, 0
    )


@pytest.mark.parametrize("name", sorted(REPORTS_REQUIRING_TRAINING_DATA))
def test_training_raises_without_rated_reviews(spark, empty_dir, name):
    with pytest.raises(ValueError, match="no rated reviews"):
        REPORTS[name](spark, empty_dir)
