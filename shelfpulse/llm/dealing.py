"""Hash-partition rows into task-sized blocks, spreading hot keys to handle skew."""

from collections.abc import Sequence
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfpulse.llm.batches import unique_column_name
from shelfpulse.operators.lookup import LookupTable
from shelfpulse.storage.scratch import materialize

# A key with multiple rows is hot if their total size exceeds this fraction of the block capacity.
HOT_KEY_FRACTION = 0.25


class BlockAssignment(NamedTuple):
    """``rows`` with a block id in ``[0, blocks)``, and whether any key is split across blocks."""

    rows: DataFrame
    blocks: int
    splits_keys: bool


def assign_blocks(
    df: DataFrame, keys: Sequence[str], size: Column, capacity: int, block_col: str
) -> BlockAssignment:
    """Materialize ``df`` and add a block id as ``block_col``, so each block's row sizes sum to about ``capacity``.

    The block id is a hash of ``keys``, with null treated as a regular key, so it is independent of the input
    partitioning. Rows with a hot key are spread across all blocks by their materialized row ids, which
    are stable across task retries.
    """
    id_col, hash_col, hot_col = (
        unique_column_name(df, name) for name in ("row_number", "key_hash", "is_hot")
    )
    keyed_df = materialize(
        df.withColumn(id_col, F.monotonically_increasing_id())
    ).withColumn(hash_col, F.xxhash64(*keys))
    sizes_df = keyed_df.groupBy(hash_col).agg(
        F.sum(size).alias("load"),
        ((F.count("*") > 1) & (F.sum(size) > HOT_KEY_FRACTION * capacity)).alias(
            hot_col
        ),
    )
    total_size, has_hot_keys = sizes_df.agg(F.sum("load"), F.bool_or(hot_col)).first()
    num_blocks = ceil((total_size or 1) / capacity)
    block_hash = F.col(hash_col)
    if has_hot_keys:
        keyed_df = LookupTable(sizes_df.where(hot_col).drop("load"), [hash_col]).join(
            keyed_df, spread_by=id_col, how="left"
        )
        block_hash = F.when(F.col(hot_col), F.xxhash64(id_col)).otherwise(block_hash)
    assigned_df = keyed_df.withColumn(
        block_col, F.pmod(block_hash, F.lit(num_blocks)).cast("int")
    )
    return BlockAssignment(
        assigned_df.drop(id_col, hash_col, hot_col), num_blocks, bool(has_hot_keys)
    )
