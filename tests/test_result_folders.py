"""Tests for the dashboard and compaction jobs using on-disk folders. The corrupt files are synthetic."""

import os
from dataclasses import replace
from datetime import UTC

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfpulse.jobs.compaction import CompactedTrends, SentimentTable
from shelfpulse.jobs.dashboards import SentimentDashboard, TrendDashboard
from shelfpulse.operators.revisions import file_inventory
from shelfpulse.plans.serving_sql import UPSERT_SENTIMENT_TABLE
from shelfpulse.sources.result_folders import (
    SENTIMENT,
    TRENDS,
    list_all_files,
    recent_rows,
    scan_folder,
)
from shelfpulse.sources.tables import Tables
from shelfpulse.storage.change_log import change_log_writer, list_latest_batches
from shelfpulse.storage.parquet import create_local_df
from tests.support import (
    STOP_WORDS,
    WINDOW_TYPE,
    assert_same_rows,
    at,
    collect_sorted_rows,
    run_sql,
)

WINDOW = pa.array([{"start": at(0), "end": at(2)}], WINDOW_TYPE)


def write_file(path, minute, content, **write_options):
    """Write raw bytes, or a dict of columns as Parquet, and set the modification time to ``at(minute)``."""
    path.parent.mkdir(parents=True, exist_ok=True)
    if isinstance(content, bytes):
        path.write_bytes(content)
    else:
        pq.write_table(pa.table(content), path, **write_options)
    mtime = at(minute).replace(tzinfo=UTC).timestamp()
    os.utime(path, (mtime, mtime))


def counts(word, count):
    return {"window": WINDOW, "word": [word], "count": [count]}


@pytest.fixture
def trend_folder(tmp_path):
    folder = tmp_path / "trend files [1]"
    utc_window_type = pa.struct(
        [(bound, pa.timestamp("us", "UTC")) for bound in ("start", "end")]
    )
    write_file(folder / "oldest.parquet", 1, counts("sand", 90))
    write_file(
        folder / "a" / "b" / "nested.parquet",
        2,
        counts("sand", 7),
        use_deprecated_int96_timestamps=True,
    )
    write_file(
        folder / "older layout.parquet",
        3,
        {"WINDOW": WINDOW.cast(utc_window_type), "Token": ["spice"], "Count": [8]},
    )
    write_file(
        folder / "no window.parquet",
        4,
        {"word": ["worm", "the", "x"], "count": pa.array([9, 50, 50], pa.int32())},
    )
    write_file(folder / "damaged.parquet", 5, b"PAR1 and then nonsense")
    write_file(folder / "newest.parquet", 6, counts("sand", 3))
    write_file(
        folder / "_temporary" / "0" / "unfinished.parquet", 7, counts("sand", 99)
    )
    write_file(folder / "empty.parquet", 8, b"")
    write_file(folder / "notes.txt", 9, b"text")
    return str(folder)


def test_trend_dashboard_reads_five_latest_files_with_mixed_schemas(
    spark, trend_folder, tmp_path
):
    dashboard = TrendDashboard(spark, f"{tmp_path}/served", STOP_WORDS)
    dashboard.refresh(recent_rows(spark, f"{tmp_path}/absent", TRENDS))
    assert dashboard.top_100().count() == 0
    dashboard.refresh(recent_rows(spark, trend_folder, TRENDS))
    assert collect_sorted_rows(
        dashboard.top_10(), "place", "word", "word_count", "window_start"
    ) == [
        (1, "worm", 9, None),
        (2, "spice", 8, at(0)),
        (3, "sand", 7, at(0)),
        (4, "sand", 3, at(0)),
    ]


def test_lists_only_latest_batches_of_long_history(spark, tmp_path):
    folder = tmp_path / "trends [1]"
    for batch_id in range(12):
        write_file(
            folder / "generation=1" / f"batch_id={batch_id}" / "part.parquet",
            batch_id,
            counts("sand", batch_id),
        )
    write_file(
        folder / "generation=1" / "batch_id=12" / "_temporary" / "part.parquet",
        12,
        counts("sand", 12),
    )

    def read_latest_counts():
        return collect_sorted_rows(
            scan_folder(spark, str(folder), TRENDS, newest=2).rows, "word_count"
        )

    assert [
        path.rpartition("=")[2] for path in list_latest_batches(spark, str(folder), 3)
    ] == ["12", "11", "10"]
    assert read_latest_counts() == [(10,), (11,)]
    write_file(folder / "by another writer.parquet", 13, counts("sand", 13))
    assert read_latest_counts() == [(11,), (13,)]


def test_change_log_is_read_in_whole_committed_non_empty_batches(spark, tmp_path):
    folder = tmp_path / "means"
    write_batch = change_log_writer(spark, str(folder), f"{tmp_path}/checkpoint")
    for batch_id, books in enumerate(["ab", "bcdefghi", "c", "", "z"]):
        rows = [
            ({"start": at(0), "end": at(3)}, book, float(batch_id)) for book in books
        ]
        write_batch(create_local_df(spark, rows, SENTIMENT.stored_schema), batch_id)
    (folder / "generation=1" / "batch_id=4" / "_rows.json").unlink()

    def load_recent():
        return recent_rows(spark, str(folder), SENTIMENT, batches=2)

    assert collect_sorted_rows(load_recent().rows, "book", "avg_sentiment") == [
        (book, 1 + (book == "c")) for book in "bcdefghi"
    ]
    dashboard = SentimentDashboard(spark, f"{tmp_path}/served")
    assert (dashboard.try_refresh(load_recent).status, dashboard.series().count()) == (
        "ok",
        8,
    )
    max(folder.glob("*/batch_id=1/*.parquet")).unlink()
    assert (dashboard.try_refresh(load_recent).status, dashboard.series().count()) == (
        "failed",
        0,
    )


def test_compaction_reports_corrupt_files_and_is_idempotent(
    spark, trend_folder, tmp_path, caplog
):
    table = CompactedTrends(spark, f"{tmp_path}/compacted")
    for _ in range(2):
        assert table.rebuild(scan_folder(spark, trend_folder, TRENDS)) == 1
        assert collect_sorted_rows(table.read()) == [
            (at(0), at(2), "sand", 3, 3),
            (at(0), at(2), "spice", 8, 1),
        ]
    assert "damaged.parquet" in caplog.text


def test_file_with_corrupt_row_group_is_reported_and_skipped(spark, tmp_path):
    path = tmp_path / "counts é%20.parquet"
    write_file(
        path,
        1,
        {"word": [f"w{n}" for n in range(15_000)], "count": range(15_000)},
        row_group_size=5000,
    )
    assert scan_folder(spark, str(tmp_path), TRENDS).usable_rows().count() == 15_000
    with path.open("r+b") as f:
        f.seek(pq.read_metadata(path).row_group(1).column(1).data_page_offset)
        f.write(bytes(200))
    folder = scan_folder(spark, str(tmp_path), TRENDS)
    assert (folder.report_damaged(), folder.usable_rows().count()) == (1, 0)


def test_inventory_includes_files_skipped_by_scans(spark, trend_folder):
    inventory = (
        file_inventory(list_all_files(spark, trend_folder, TRENDS))
        .orderBy("modified_at")
        .collect()
    )
    assert [(file.status, file.recency, file.is_read) for file in inventory] == [
        ("usable", 6, False),
        ("usable", 5, True),
        ("usable", 4, True),
        ("usable", 3, True),
        ("damaged", 2, False),
        ("usable", 1, True),
        ("unfinished", None, False),
        ("empty", None, False),
        ("not_parquet", None, False),
    ]


def test_scan_folder_raises_on_missing_required_columns(spark, tmp_path):
    write_file(tmp_path / "other.parquet", 1, {"word": ["sand"]})
    with pytest.raises(ValueError, match="expected word or token, count"):
        scan_folder(spark, str(tmp_path), TRENDS)


def test_sentiment_dashboard_shows_placeholder_until_data_arrives(spark, tmp_path):
    folder = tmp_path / "means"
    dashboard = SentimentDashboard(spark, f"{tmp_path}/served")
    write_file(folder / "damaged.parquet", 1, b"nonsense")
    dashboard.refresh(recent_rows(spark, str(folder), SENTIMENT))
    assert collect_sorted_rows(dashboard.series().drop("window_start")) == [
        ("No Data", 0.0, None, None)
    ]

    later_window = pa.array([{"start": at(1), "end": at(4)}], WINDOW_TYPE)
    write_file(
        folder / "a.parquet",
        2,
        {"window": WINDOW, "book": ["Emma"], "avg_sentiment": [0.9]},
    )
    write_file(
        folder / "b.parquet",
        3,
        {"Window": later_window, "BOOK": ["Dune"], "Avg_Sentiment": [0.3]},
    )
    report = dashboard.refresh(recent_rows(spark, str(folder), SENTIMENT))
    assert (
        report.rows_loaded,
        report.unreadable_files,
        dashboard.series().count(),
    ) == (2, 1, 2)
    assert collect_sorted_rows(dashboard.latest()) == [
        ("Dune", at(1), 0.3, "🙂 Positive", "#66bb6a")
    ]
    assert collect_sorted_rows(
        scan_folder(spark, str(folder), SENTIMENT, since=at(2)).usable_rows(), "book"
    ) == [("Dune",)]


def test_upsert_handles_out_of_order_and_duplicate_batches(
    spark, awkward_dir, tmp_path
):
    folder = Tables(spark, awkward_dir).result_files(SENTIMENT)
    table = SentimentTable(spark, str(tmp_path))
    for batch_id in (2, 0, 1, 2):
        table.merge(
            replace(folder, files=folder.files.where(f"file_id % 3 = {batch_id}"))
        )
    assert_same_rows(
        table.read().toArrow(), run_sql(awkward_dir, UPSERT_SENTIMENT_TABLE)
    )
