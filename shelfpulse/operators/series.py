"""Running aggregates over series that are too large for a single task.

A plain window function shuffles an entire series into one partition. These operators split it into
blocks that are processed in parallel, and use one summary row per block to carry results forward.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NEGLIGIBLE_WEIGHT = 1e-100


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate that supports partial aggregation: ``merge`` combines two partial results, which may be null."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


def total(value: Column) -> MergeableAggregate:
    """Build a running sum of the preceding values, defaulting to 0 if there are none."""
    return MergeableAggregate(
        value, F.sum, lambda left, right: F.zeroifnull(left) + F.zeroifnull(right)
    )


def greatest(value: Column) -> MergeableAggregate:
    """Build a running maximum of the preceding values. Acts as ``lag`` for a struct starting with the sort key."""
    return MergeableAggregate(value, F.max, F.greatest)


def least(value: Column) -> MergeableAggregate:
    """Build a running minimum of the preceding values."""
    return MergeableAggregate(value, F.min, F.least)


def aggregate_preceding(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    blocks: Sequence[Column],
    descending: bool = False,
    **aggregates: MergeableAggregate,
) -> DataFrame:
    """Add a column for each aggregate, computed over the preceding rows of the series (an exclusive scan).

    Series are partitioned by ``keys`` and sorted by ``order``; neither may be null. ``blocks`` split
    each series into ranges, from finest to coarsest, and must be non-decreasing in ``order``. ``rows``
    is read twice, so materialize it first if it is expensive to compute.
    """
    all_block_cols = [f"_block_{level}" for level in range(len(blocks))]
    direction = F.desc if descending else F.asc

    def scan(
        df: DataFrame,
        order_col: str,
        block_cols: list[str],
        aggs: dict[str, MergeableAggregate],
    ) -> DataFrame:
        partition_cols = [*keys, *block_cols]
        preceding_window = Window.partitionBy(*partition_cols).orderBy(
            direction(order_col)
        )
        preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
        local_prefixes = df.withColumns(
            {
                name: agg.aggregate(agg.value).over(preceding_window)
                for name, agg in aggs.items()
            }
        )
        if not block_cols:
            return local_prefixes
        block_summaries = df.groupBy(*partition_cols).agg(
            *(agg.aggregate(agg.value).alias(f"_{name}") for name, agg in aggs.items())
        )
        block_aggs = {
            f"_{name}": replace(agg, value=F.col(f"_{name}"))
            for name, agg in aggs.items()
        }
        merged_cols = {
            name: agg.merge(F.col(f"_{name}"), F.col(name))
            for name, agg in aggs.items()
        }
        block_prefixes = scan(
            block_summaries, block_cols[0], block_cols[1:], block_aggs
        )
        return (
            local_prefixes.join(block_prefixes, partition_cols)
            .withColumns(merged_cols)
            .drop(*block_aggs)
        )

    with_blocks = rows.withColumns(dict(zip(all_block_cols, blocks)))
    return scan(with_blocks, order, all_block_cols, aggregates).select(
        *rows.columns, *aggregates
    )


def smooth_exponentially(
    df: DataFrame, keys: Sequence[str], index_col: str, value_col: str, alpha: float
) -> DataFrame:
    """Add ``smoothed``, the exponential moving average ``alpha * value + (1 - alpha) * previous_smoothed``.

    ``index_col`` numbers each series from 0, and the first row keeps its value. The recurrence unrolls
    to a running sum of scaled values. It is computed in blocks just long enough for a row's weight to
    decay far below double precision, so the scale factors cannot overflow and each block depends only
    on the last value of the previous block.
    """
    if not 0 < alpha < 1:
        raise ValueError("The weight must lie strictly between 0 and 1")
    decay = 1 - alpha
    block_size = math.ceil(math.log(NEGLIGIBLE_WEIGHT, decay))
    index_in_block = F.col(index_col) % block_size
    weight = F.when(F.col(index_col) == 0, 1.0).otherwise(alpha)
    scaled_value = weight * F.col(value_col) * F.pow(decay, -index_in_block)

    with_blocks = df.withColumn("_block", F.expr(f"{index_col} div {block_size}"))
    carryover = with_blocks.groupBy(*keys, (F.col("_block") + 1).alias("_block")).agg(
        (F.sum(scaled_value) * decay**block_size).alias("_handed_on")
    )
    running_window = Window.partitionBy(*keys, "_block").orderBy(index_col)
    return (
        with_blocks.withColumn("_own", F.sum(scaled_value).over(running_window))
        .join(carryover, [*keys, "_block"], "left")
        .withColumn(
            "smoothed",
            (F.zeroifnull("_handed_on") + F.col("_own")) * F.pow(decay, index_in_block),
        )
        .select(*df.columns, "smoothed")
    )
