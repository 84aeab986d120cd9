"""Top-N selection and row numbering that avoid sorting a whole table in a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfpulse.functions.positions import row_index_in_partition
from shelfpulse.storage.scratch import materialize

ID_RANGE_BITS = 16

SortOrder = Sequence[Column | str]


def top(df: DataFrame, limit: int, order: SortOrder) -> DataFrame:
    """Return the top ``limit`` rows, with their 1-based rank (``place``) as the first column."""
    rank = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(limit).select(rank.alias("place"), "*")


def top_per_group(
    df: DataFrame, keys: Sequence[str], limit: int, order: SortOrder
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with their 1-based rank (``place``).

    Spark applies the limit on both sides of the shuffle, so a large group sends only ``limit`` rows
    from each task.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", rank).where(F.col("place") <= limit)


def add_row_numbers(df: DataFrame, order: SortOrder, output_column: str) -> DataFrame:
    """Add consecutive 1-based row numbers in ``order``.

    Each range partition is sorted locally and offset by the row count of the preceding partitions.
    The sorted rows are materialized because range boundaries are resampled on every execution.
    """
    partitioned = materialize(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select(
            "*",
            F.spark_partition_id().alias("_range"),
            row_index_in_partition().alias("_position"),
        )
    )
    partition_size = F.count("*")
    # One row per shuffle partition, regardless of table size.
    offsets = partitioned.groupBy("_range").agg(partition_size.alias("_size"))
    offsets = offsets.select(
        "_range",
        (F.sum("_size").over(Window.orderBy("_range")) - F.col("_size")).alias(
            "_start"
        ),
    )
    row_number = F.col("_start") + F.col("_position") + 1
    return partitioned.join(F.broadcast(offsets), "_range").select(
        *df.columns, row_number.alias(output_column)
    )


def limit_by_id(df: DataFrame, id_column: str, limit: int) -> DataFrame:
    """Return the ``limit`` rows with the smallest values of a unique integer id.

    A histogram of the ids locates the cutoff, so the result is a plain filter on ``df``. The filter
    is pushed down to the scan, and the rows are neither sorted nor moved to a single partition.
    """
    ids = df.select(id_column, F.shiftright(id_column, ID_RANGE_BITS).alias("id_range"))
    histogram = ids.groupBy("id_range").count().orderBy("id_range").limit(limit)
    preceding_count = F.sum("count").over(Window.orderBy("id_range")) - F.col("count")
    last_range, range_offset = (
        histogram.withColumn("earlier", preceding_count)
        .where(F.col("earlier") < limit)
        .agg(F.max("id_range"), F.max("earlier"))
        .first()
    )
    if last_range is None:
        return df.limit(0)
    range_start = last_range << ID_RANGE_BITS
    range_ids = ids.where(
        F.col(id_column).between(range_start, range_start + 2**ID_RANGE_BITS - 1)
    )
    cutoff_id = (
        range_ids.orderBy(id_column)
        .limit(limit - range_offset)
        .agg(F.max(id_column))
        .first()[0]
    )
    return df.where(F.col(id_column) <= cutoff_id)
