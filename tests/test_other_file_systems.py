"""Tests for jobs on non-local file systems. A Hadoop ViewFs mount table simulates cluster storage."""

import uuid

import pytest

from shelfpulse.plans import (
    publishing,
    publishing_sql,
    trend_streams,
    trend_streams_sql,
)
from shelfpulse.storage import scratch
from tests.support import assert_same_rows, run_sql


@pytest.fixture(autouse=True)
def mounted_scratch(spark, tmp_path, monkeypatch):
    cluster = f"cluster{uuid.uuid4().hex}"
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{cluster}.link./shared", tmp_path.as_uri()
    )
    monkeypatch.setattr(
        scratch, "shared_folder", lambda _spark: f"viewfs://{cluster}/shared"
    )


@pytest.mark.parametrize(
    ("report", "statement"),
    [
        pytest.param(
            publishing.skipped_export_records,
            publishing_sql.SKIPPED_EXPORT_RECORDS,
            id="publishing",
        ),
        pytest.param(
            trend_streams.trend_job_to_dashboard,
            trend_streams_sql.TREND_JOB_TO_DASHBOARD,
            id="change log",
        ),
        pytest.param(
            trend_streams.live_top_words_stream,
            trend_streams_sql.LIVE_TOP_WORDS_STREAM,
            id="keyed table",
        ),
    ],
)
def test_report_matches_reference_sql_on_viewfs(
    spark, awkward_dir, tmp_path, report, statement
):
    assert_same_rows(
        report(spark, awkward_dir).toArrow(), run_sql(awkward_dir, statement)
    )
    assert any(tmp_path.iterdir())
