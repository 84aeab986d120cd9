"""Change log for streaming aggregations, storing each micro-batch's updated rows in its own partition."""

import heapq
import json
import re
from collections.abc import Callable, Iterator, Sequence
from itertools import islice

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shelfpulse.storage.files import FileEntry, Location, literal_pattern
from shelfpulse.storage.parquet import create_local_df, read_or_empty

BATCH_BITS = 40
ROW_COUNT_FILE = "_rows.json"
_REVISION_SCHEMA = "generation bigint, batch_id bigint"

BatchWriter = Callable[[DataFrame, int], None]


def change_log_writer(spark: SparkSession, path: str, checkpoint: str) -> BatchWriter:
    """Return a ``foreachBatch`` function that writes ``path/generation=G/batch_id=N``, then records its row count.

    A replayed batch overwrites its own partition. Each new checkpoint allocates the next generation,
    so a job started from scratch, whose batch IDs restart at 0, supersedes older output without
    modifying it.
    """

    def allocate_generation() -> int:
        root = Location(spark, path)
        next_generation = 1 + max(
            (int(name.split("=")[1]) for name in root.glob("generation=*")), default=0
        )
        (root / f"generation={next_generation}").make_folder()
        return next_generation

    generation = (Location(spark, checkpoint) / "generation.json").remember(
        allocate_generation
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_path = f"{path}/generation={generation}/batch_id={batch_id}"
        observation = Observation()
        batch_df.observe(observation, F.count("*").alias("rows")).write.mode(
            "overwrite"
        ).parquet(batch_path)
        Location(spark, f"{batch_path}/{ROW_COUNT_FILE}").remember(
            lambda: observation.get["rows"]
        )

    return write_batch


def read_changes(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the full change log, including the ``generation`` and ``batch_id`` columns."""
    return read_or_empty(spark, path, f"{schema}, {_REVISION_SCHEMA}")


def read_latest_values(
    spark: SparkSession, path: str, schema: str, keys: Sequence[str]
) -> DataFrame:
    """Read the latest values for each window and key, with ``window_start`` and ``window_end`` columns."""
    bounds = [
        F.col(f"window.{bound}").alias(f"window_{bound}") for bound in ("start", "end")
    ]
    changes_df = read_changes(spark, path, schema).select(*bounds, "*").drop("window")
    batch_count = len(Location(spark, path).glob("generation=*/batch_id=*"))
    return _get_latest_values(
        changes_df, ["window_start", "window_end", *keys], batch_count
    )


def read_last_batches(
    spark: SparkSession, path: str, schema: str, keys: Sequence[str], count: int
) -> DataFrame:
    """Read the latest values per key from the last ``count`` completed, non-empty batches.

    Each batch is read in full, regardless of its file count. Missing or unreadable data raises an error.
    """
    row_counts = dict(islice(_iter_completed_batches(Location(spark, path)), count))
    if not row_counts:
        return create_local_df(spark, [], schema)
    reader = spark.read.schema(f"{schema}, {_REVISION_SCHEMA}").option("basePath", path)
    changes_df = reader.parquet(*map(literal_pattern, row_counts))
    if (num_rows := changes_df.count()) != sum(row_counts.values()):
        raise OSError(
            f"The newest batches in {path} wrote {sum(row_counts.values())} rows, but {num_rows} are there"
        )
    return _get_latest_values(changes_df, keys, len(row_counts))


def is_change_log(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` contains a change log written by this library."""
    return bool(Location(spark, path).glob("generation=*"))


def _iter_completed_batches(root: Location) -> Iterator[tuple[str, int]]:
    """Yield the path and row count of each completed, non-empty batch, newest first."""

    def iter_partitions_desc(parent: Location, column: str) -> Iterator[Location]:
        values = sorted(
            (int(name.split("=")[1]) for name in parent.glob(f"{column}=*")),
            reverse=True,
        )
        return (parent / f"{column}={value}" for value in values)

    for generation in iter_partitions_desc(root, "generation"):
        for batch in iter_partitions_desc(generation, "batch_id"):
            if (count_file := batch / ROW_COUNT_FILE).exists() and (
                row_count := json.loads(count_file.read())
            ):
                yield batch.path, row_count


def _get_latest_values(
    changes_df: DataFrame, keys: Sequence[str], batch_count: int
) -> DataFrame:
    value_columns = changes_df.drop(*keys, "generation", "batch_id").columns
    # Keys are unique within a batch, so a single batch needs no shuffle.
    if batch_count <= 1:
        return changes_df.select(*keys, *value_columns)
    revision = F.shiftleft("generation", BATCH_BITS) + F.col("batch_id")
    return changes_df.groupBy(*keys).agg(
        *(F.max_by(name, revision).alias(name) for name in value_columns)
    )


def read_merged(
    spark: SparkSession, path: str, schema: str, keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Merge each key's partial aggregates across batches using ``agg_exprs``.

    As with updated values, a key's latest generation supersedes the older ones.
    """
    merged_df = (
        read_changes(spark, path, schema).groupBy(*keys, "generation").agg(*agg_exprs)
    )
    if len(Location(spark, path).glob("generation=*")) <= 1:
        return merged_df.drop("generation")
    value_columns = merged_df.drop(*keys, "generation").columns
    return merged_df.groupBy(*keys).agg(
        *(F.max_by(name, "generation").alias(name) for name in value_columns)
    )


def list_latest_batches(spark: SparkSession, path: str, count: int) -> list[str]:
    """List each generation's last ``count`` batch directories, or none if ``path`` has other visible content.

    This locates the newest files without listing every file in the history.
    """

    def list_visible_entries(directory: str) -> list[FileEntry]:
        return [
            entry
            for entry in Location(spark, directory).children()
            if not entry.is_hidden
        ]

    def are_partition_dirs(entries: list[FileEntry], column: str) -> bool:
        return all(
            entry.is_folder and re.fullmatch(rf"{column}=\d+", entry.name)
            for entry in entries
        )

    generations = list_visible_entries(path)
    if not are_partition_dirs(generations, "generation"):
        return []
    latest_batches = []
    for generation in generations:
        batches = list_visible_entries(generation.path)
        if not are_partition_dirs(batches, "batch_id"):
            return []
        latest_batches += heapq.nlargest(
            count, batches, key=lambda batch: int(batch.name.split("=")[1])
        )
    return [batch.path for batch in latest_batches]
