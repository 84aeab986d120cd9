"""Link the members of each group that satisfy a pairwise predicate, without materializing all pairs.

A task compares the members of one cell, skips pairs that are already connected, and emits at most one
edge per member. A group that is too large for one cell is processed in two exact steps:

1. The group is hash-partitioned into blocks, and its smallest id, the pivot, is replicated to each block.
   In a group of duplicates, nearly all members connect to the pivot within their block, in linear time.
2. The remaining (unmatched) members form separate blocks, each of which is compared with every other block.

Pages generated from one template all end up unmatched, which would make step 2 quadratic. Groups with
many unmatched members are therefore prefiltered: members that cannot match anything are dropped, and
fringe members, which cannot match each other, are compared only with the remaining (core) members.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfpulse.llm.batches import lengths_to_offsets
from shelfpulse.llm.similarity_sketch import PairPredicate
from shelfpulse.operators.lookup import LookupTable
from shelfpulse.session import get_shuffle_partitions
from shelfpulse.shipping import ship_package
from shelfpulse.storage.scratch import materialize

PAYLOAD_BYTES_PER_BATCH = 2**21
# Up to this many blocks of unmatched members, direct comparison is cheaper than prefiltering the group.
MAX_UNFILTERED_BLOCKS = 4

# The parts of a group in block-numbering order, and the inclusive range of parts each is compared with.
# REACHED members are connected to the pivot; STRAY members are unmatched.
_REACHED_FRINGE, _REACHED_CORE, _STRAY_CORE, _STRAY_FRINGE = range(4)
_PARTS_TO_COMPARE = [
    [_STRAY_CORE, _STRAY_CORE],
    [_STRAY_CORE, _STRAY_FRINGE],
    [_REACHED_FRINGE, _STRAY_FRINGE],
    [_REACHED_CORE, _STRAY_CORE],
]

TestMaker = Callable[[pa.Array, np.ndarray], PairPredicate]
CandidateFilter = Callable[[DataFrame], DataFrame]


def link_within_groups(
    members: DataFrame,
    payloads: DataFrame,
    make_test: TestMaker,
    prefilter: CandidateFilter,
) -> DataFrame:
    """Return ``source, target`` edges that connect every pair in a group passing the prefilter and the predicate.

    ``members`` has ``group``, ``id`` and ``weight``, the fraction of a block that the member occupies.
    ``payloads`` maps each ``id`` to the ``payload`` from which ``make_test`` builds the predicate.
    ``prefilter`` takes a DataFrame of ``id`` and returns the ids that could match another id in it, each
    with an ``is_fringe`` flag.
    """
    ship_package(members.sparkSession)
    num_blocks = F.col("blocks")
    block = F.col("block")
    large_groups = members.groupBy("group").agg(
        F.min("id").alias("pivot"), _count_blocks(F.lit(True)).alias("blocks")
    )
    large_groups = LookupTable(large_groups.where(num_blocks > 1), ["group"])
    block_members = (
        large_groups.join(members, spread_by="id", how="left")
        .withColumn(
            "block", F.coalesce(F.pmod(F.hash("group", "id"), num_blocks), F.lit(0))
        )
        .withColumn("company", F.count("*").over(Window.partitionBy("group", "block")))
        .where((F.col("company") > 1) | num_blocks.isNotNull())
    )
    if large_groups.rows:
        block_members = materialize(block_members)
    cell_ids = F.when(
        F.col("id") == F.col("pivot"), F.sequence(F.lit(0), num_blocks - 1)
    ).otherwise(F.array(block))
    cell_members = block_members.join(payloads, "id").select(
        "*", F.col("id").alias("root"), F.explode(cell_ids).alias("cell")
    )
    edges = _find_cell_components(cell_members, make_test)
    if large_groups.rows:
        edges = materialize(edges)
        member_roots = edges.select("group", F.col("source").alias("id"), "target")
        large_group_members = block_members.where(num_blocks.isNotNull()).join(
            member_roots, ["group", "id"], "left"
        )
        large_group_members = materialize(
            large_group_members.withColumn("root", F.coalesce("target", "id"))
        )
        edges = edges.unionByName(
            _find_cell_components(
                build_unmatched_cells(large_group_members, prefilter).join(
                    payloads, "id"
                ),
                make_test,
            )
        )
    return edges.drop("group")


def build_unmatched_cells(
    large_group_members: DataFrame, prefilter: CandidateFilter
) -> DataFrame:
    """Return ``group, cell, id, root`` rows, with one cell per pair of blocks that may still be missing an edge.

    ``large_group_members`` has each member with its group's ``pivot`` and its current component ``root``.
    """
    members = _assign_parts(large_group_members, prefilter)
    part = F.col("part")
    starts = F.col("starts")
    other_block = F.col("partner")
    block_counts = (
        _count_blocks(part == part_id) for part_id in range(len(_PARTS_TO_COMPARE))
    )
    block_offsets = members.groupBy("group").agg(
        F.array(*accumulate(block_counts, initial=F.lit(0))).alias("starts")
    )
    block = starts[part] + F.pmod(F.xxhash64("id"), starts[part + 1] - starts[part])
    part_range = F.lit(_PARTS_TO_COMPARE)[part]
    first_block = starts[part_range[0]]
    last_block = starts[part_range[1] + 1] - 1
    # A cell also compares rows within each of its two blocks, so a self-pair is needed only in single-block groups.
    is_needed = (block != other_block) | (F.array_max(starts) == 1)
    cell = F.shiftleft(F.greatest(block, other_block), 32) + F.least(block, other_block)
    return (
        LookupTable(block_offsets, ["group"])
        .join(members, spread_by="id")
        .withColumn(
            "partner",
            F.explode(
                F.when(first_block <= last_block, F.sequence(first_block, last_block))
            ),
        )
        .where(is_needed)
        .select("group", cell.alias("cell"), "id", "root")
    )


def _assign_parts(
    large_group_members: DataFrame, prefilter: CandidateFilter
) -> DataFrame:
    """Return the match candidates in groups that have unmatched members, each labelled with its ``part``."""
    is_unmatched = F.col("root") != F.col("pivot")
    is_diverse = F.col("is_diverse")
    is_fringe = F.col("is_fringe")
    needs_prefilter = (_count_blocks(is_unmatched) > MAX_UNFILTERED_BLOCKS).alias(
        "is_diverse"
    )
    groups = LookupTable(
        large_group_members.where(is_unmatched).groupBy("group").agg(needs_prefilter),
        ["group"],
    )
    members = groups.join(large_group_members, spread_by="id")
    candidates = members.where(~is_diverse).withColumn("is_fringe", F.lit(False))
    if not groups.table.where(is_diverse).isEmpty():
        to_filter = members.where(is_diverse)
        candidates = candidates.unionByName(
            materialize(
                to_filter.join(prefilter(to_filter.select("id").distinct()), "id")
            )
        )
    unmatched_part = F.when(is_fringe, _STRAY_FRINGE).otherwise(_STRAY_CORE)
    matched_part = F.when(is_fringe, _REACHED_FRINGE).otherwise(_REACHED_CORE)
    return candidates.withColumn(
        "part", F.when(is_unmatched, unmatched_part).otherwise(matched_part)
    )


def _count_blocks(condition: Column) -> Column:
    return F.ceil(F.sum(F.when(condition, F.col("weight")).otherwise(0))).cast("int")


def _find_cell_components(cell_members: DataFrame, make_test: TestMaker) -> DataFrame:
    """Return an edge from each ``root`` to the smallest root it is connected to within its cell."""
    return (
        cell_members.select("group", "cell", "root", "payload")
        .repartition(get_shuffle_partitions(cell_members.sparkSession), "group", "cell")
        .sortWithinPartitions("group", "cell", F.desc("root"))
        .mapInArrow(
            partial(_connect_batches, make_test), "group long, source long, target long"
        )
    )


def _connect_batches(
    make_test: TestMaker, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Process complete cells in chunks, buffering each batch's last cell because it may continue in the next."""
    carryover: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.concat_batches([*carryover, batch])
        starts = np.flatnonzero(_is_run_start(rows, "group", "cell"))
        byte_offsets = lengths_to_offsets(pc.binary_length(rows["payload"]).to_numpy())[
            starts
        ]
        boundaries = np.union1d(
            starts[np.diff(byte_offsets // PAYLOAD_BYTES_PER_BATCH, prepend=-1) > 0],
            starts[-1:],
        )
        for start, end in pairwise(boundaries.tolist()):
            yield _connect_cells(rows[start:end], make_test)
        carryover = [rows[int(starts[-1]) :]]
    for rows in carryover:
        yield _connect_cells(rows, make_test)


def _connect_cells(rows: pa.RecordBatch, make_test: TestMaker) -> pa.RecordBatch:
    """Compute the connected-component edges of each cell, vectorized across cells.

    Each row in turn is the anchor and is compared with the later rows not yet in its component. Rows start
    with one label per root. Roots are sorted descending within a cell, so the largest label is the smallest root.
    """
    is_cell_start = _is_run_start(rows, "group", "cell")
    is_root_start = _is_run_start(rows, "group", "cell", "root")
    cells = np.cumsum(is_cell_start) - 1
    labels = np.cumsum(is_root_start) - 1
    first_rows = np.flatnonzero(is_root_start)
    is_match = make_test(rows["payload"], cells)
    candidates = np.arange(len(rows))
    anchors = np.flatnonzero(is_cell_start)[cells]
    root_starts = first_rows[labels]
    while (has_anchor := anchors < root_starts[candidates]).any():
        candidates = candidates[has_anchor]
        anchors = anchors[has_anchor]
        disconnected = np.flatnonzero(labels[anchors] != labels[candidates])
        if len(disconnected):
            matches = disconnected[
                is_match(anchors[disconnected], candidates[disconnected])
            ]
            matched_rows = np.concatenate([anchors[matches], candidates[matches]])
            max_labels = np.zeros(cells[-1] + 1, np.int64)
            np.maximum.at(max_labels, cells[matched_rows], labels[matched_rows])
            label_map = np.arange(len(first_rows))
            label_map[labels[matched_rows]] = max_labels[cells[matched_rows]]
            labels = label_map[labels]
        anchors = anchors + 1
    roots = rows["root"].to_numpy()
    targets = roots[first_rows[labels]]
    edges = pa.record_batch(
        {"group": rows["group"], "source": roots, "target": targets}
    )
    return edges.filter(is_root_start & (roots != targets))


def _is_run_start(rows: pa.RecordBatch, *columns: str) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one in any of ``columns``."""
    values = [rows[column].to_numpy() for column in columns]
    return np.append(
        True, np.any([column[1:] != column[:-1] for column in values], axis=0)
    )
