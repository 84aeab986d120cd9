"""Tests for snapshot tables, keyed table upserts and scratch storage."""

import os
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from shelfpulse.storage.files import Location
from shelfpulse.storage.listing import list_files_recursive
from shelfpulse.storage.parquet import create_local_df
from shelfpulse.storage.scratch import (
    create_scratch_folder,
    shared_folder,
    temporary_tables,
)
from shelfpulse.storage.versioned import KeyedTable, SnapshotTable
from tests.support import get_physical_plan, collect_sorted_rows

SCHEMA = "key bigint, value string"


def keyed_table(spark, path, **options):
    return KeyedTable(
        spark, str(path), SCHEMA, ["key"], slice_by=F.expr("key div 10"), **options
    )


def list_versions(path: Path) -> list[int]:
    return sorted(int(folder.name.split("=")[1]) for folder in path.glob("version=*"))


def test_upserts_match_dict_updates_across_compactions(spark, tmp_path):
    table = keyed_table(spark, tmp_path, fold_after=3)
    expected = {}
    for step, keys in enumerate(
        [(1, 2, 25), (2, 11), (1, 12), (), (3, 11), (2,), (1,), (3,)]
    ):
        updates = {key: f"step {step}" for key in keys}
        table.upsert(create_local_df(spark, updates.items(), SCHEMA))
        expected |= updates
        assert collect_sorted_rows(keyed_table(spark, tmp_path).read()) == sorted(
            expected.items()
        )

    assert [key for key, _ in collect_sorted_rows(table.read(last_slices=2))] == [
        11,
        12,
        25,
    ]
    assert [path.parent.name for path in tmp_path.glob("*/slice=2")] == ["version=1"]
    assert len(list_versions(tmp_path)) < max(list_versions(tmp_path))


def test_listing_cost_stays_bounded_and_closed_partitions_are_compacted(
    spark, tmp_path, monkeypatch
):
    listed_counts = []
    original_matches = Location._matches

    def counting_matches(self, pattern):
        matches = original_matches(self, pattern)
        listed_counts[-1] += len(matches or ())
        return matches

    monkeypatch.setattr(Location, "_matches", counting_matches)
    for step in range(14):
        if step in (0, 7):
            table = keyed_table(spark, tmp_path, fold_after=3)
        listed_counts.append(0)
        table.upsert(
            create_local_df(
                spark, [(10 * step, "closed"), (10 * step + 10, "open")], SCHEMA
            )
        )
        table.read(last_slices=2)
    assert max(listed_counts[1:7]) == max(listed_counts[8:]) == 3
    actual_df = keyed_table(spark, tmp_path).read()
    assert collect_sorted_rows(actual_df) == [
        (10 * step, "closed") for step in range(14)
    ] + [(140, "open")]
    assert len(actual_df.inputFiles()) <= 15 + 3


def test_small_upserts_do_not_rewrite_large_table(spark, tmp_path):
    def open_table():
        return KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], fold_after=3)

    open_table().upsert(
        spark.range(40_000).select(
            F.col("id").alias("key"), F.expr("md5(string(id)) AS value")
        )
    )
    for step in range(6):
        open_table().upsert(
            create_local_df(spark, [(key, f"step {step}") for key in range(40)], SCHEMA)
        )
    rows_per_version = collect_sorted_rows(
        spark.read.parquet(str(tmp_path)).groupBy("version").count()
    )
    assert (
        len(rows_per_version) > 7
        and max(count for _, count in rows_per_version[1:]) == 40
    )
    assert collect_sorted_rows(
        open_table().read().where("key < 40").groupBy("value").count()
    ) == [("step 5", 40)]
    assert open_table().read().count() == 40_000


def test_precedence_makes_upserts_order_independent(spark, tmp_path):
    table = keyed_table(spark, tmp_path, precedence=F.col("value"), fold_after=2)
    for value in "bac":
        table.upsert(create_local_df(spark, [(1, value)], SCHEMA))
    assert collect_sorted_rows(table.read()) == [(1, "a")]


def test_uncommitted_upsert_is_ignored_and_can_be_retried(spark, tmp_path):
    for value in ("old", "new"):
        keyed_table(spark, tmp_path).upsert(
            create_local_df(spark, [(1, value)], SCHEMA)
        )
    (tmp_path / "version=2" / "_SUCCESS").unlink()
    table = keyed_table(spark, tmp_path)
    assert collect_sorted_rows(table.read()) == [(1, "old")]
    table.upsert(create_local_df(spark, [(1, "new")], SCHEMA))
    assert collect_sorted_rows(table.read()) == [(1, "new")]


def test_snapshot_table_deletes_only_its_own_old_versions(spark, tmp_path):
    assert SnapshotTable(spark, f"{tmp_path}/absent", SCHEMA).read().columns == [
        "key",
        "value",
    ]
    SnapshotTable(spark, str(tmp_path), SCHEMA).replace(
        create_local_df(spark, [(0, "earlier run")], SCHEMA)
    )
    table = SnapshotTable(spark, str(tmp_path), SCHEMA)
    for key in range(1, 5):
        table.replace(create_local_df(spark, [(key, "this run")], SCHEMA))
    assert collect_sorted_rows(table.read()) == [(4, "this run")]
    assert list_versions(tmp_path) == [1, 3, 4, 5]


def test_single_version_partitions_are_read_without_shuffle(spark, tmp_path):
    table = keyed_table(spark, tmp_path)
    for key in (1, 11):
        table.upsert(create_local_df(spark, [(key, "only")], SCHEMA))
    assert "Exchange" not in get_physical_plan(table.read())
    assert collect_sorted_rows(table.read()) == [(1, "only"), (11, "only")]


def test_recursive_listing_includes_hidden_and_special_character_names(spark, tmp_path):
    names = [
        "_hidden",
        "a b%20[1].txt",
        "deep/er/é📚",
        "two\nlines",
        "x; isDirectory=true; modification_time=1",
    ]
    for size, name in enumerate(names):
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(bytes(size))
        os.utime(tmp_path / name, (size + 1, size + 1))
    assert collect_sorted_rows(list_files_recursive(spark, str(tmp_path))) == [
        (f"file:{tmp_path}/{name}", 1000 * (size + 1), size)
        for size, name in enumerate(names)
    ]


def test_persisted_value_is_computed_once(spark, tmp_path):
    location = Location(spark, f"{tmp_path}/new/note.json")
    assert (
        location.remember(lambda: {"é": [1]})
        == location.remember(lambda: "other")
        == {"é": [1]}
    )


def test_scratch_folders_use_shared_folder_and_support_scoped_cleanup(spark):
    unscoped_path = create_scratch_folder(spark, "test")
    with temporary_tables():
        scoped_path = create_scratch_folder(spark, "test")
        assert Location(spark, scoped_path).exists()
    assert unscoped_path.startswith(shared_folder(spark))
    assert (
        Location(spark, unscoped_path).exists()
        and not Location(spark, scoped_path).exists()
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        shared_folder(
            SimpleNamespace(
                sparkContext=context, conf={"spark.checkpoint.dir": "/shared"}
            )
        )
        == "/shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
