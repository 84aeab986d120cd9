"""Tests that block sizes stay bounded under skew, where one key accounts for a third of the rows."""

import pytest
from pyspark.sql import functions as F

from shelfpulse.llm.dealing import assign_blocks
from tests.support import collect_sorted_rows


@pytest.mark.usefixtures("without_broadcasts")
def test_only_hot_keys_are_split_across_blocks(spark):
    key_expr = "CASE id % 3 WHEN 0 THEN NULL WHEN 1 THEN -1 ELSE id DIV 6 END AS key"
    df = spark.range(6000).selectExpr(
        "id", key_expr, "1 AS row_number", "2 AS key_hash", "3 AS is_hot", "4 AS load"
    )
    assignment = assign_blocks(df, ["key"], F.lit(2), 400, "block")
    assert (assignment.blocks, assignment.splits_keys) == (30, True)
    assert collect_sorted_rows(assignment.rows.drop("block")) == collect_sorted_rows(df)
    assert (
        max(
            count
            for _, count in collect_sorted_rows(
                assignment.rows.groupBy("block").count()
            )
        )
        < 260
    )
    assert (
        assignment.rows.where("key >= 0").select("key", "block").distinct().count()
        == 1000
    )


def test_block_assignment_is_independent_of_partitioning(spark):
    first, second = (
        assign_blocks(spark.range(0, 500, 1, partitions), ["id"], F.lit(1), 50, "block")
        for partitions in (1, 7)
    )
    assert not first.splits_keys and collect_sorted_rows(
        first.rows
    ) == collect_sorted_rows(second.rows)


def test_empty_input_produces_one_empty_block(spark):
    assignment = assign_blocks(spark.range(0), ["id"], F.lit(1), 50, "block")
    assert (
        collect_sorted_rows(assignment.rows),
        assignment.blocks,
        assignment.splits_keys,
    ) == ([], 1, False)
