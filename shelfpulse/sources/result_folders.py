"""Readers for the output folders of the trend and sentiment jobs.

These folders can contain uncommitted, empty and corrupt files, as well as files with older schemas.
"""

import logging
from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfpulse import schemas
from shelfpulse.functions.times import timestamp_to_ntz
from shelfpulse.session import listing_defaults, settings
from shelfpulse.shipping import ship_package
from shelfpulse.storage.change_log import (
    is_change_log,
    list_latest_batches,
    read_last_batches,
)
from shelfpulse.storage.files import Location, literal_pattern
from shelfpulse.storage.listing import list_files_recursive, resolve_arrow_path
from shelfpulse.storage.parquet import create_local_df
from shelfpulse.storage.scratch import materialize

log = logging.getLogger(__name__)

USABLE = "usable"
DAMAGED = "damaged"
SUFFIX = ".parquet"

_TOLERANT_SCAN_OPTIONS = {
    "ignoreCorruptFiles": True,
    "parquet.page.verify-checksum.enabled": True,
}


@dataclass(frozen=True)
class Sink:
    """Configuration for one type of result folder.

    ``stored_schema`` is the file schema, and ``table`` names the schema of the returned rows. A file must
    have at least one column from each group in ``required``; the first column is the per-window ``key``.
    A dashboard shows ``batches_per_refresh`` batches from a job, or ``files_per_refresh`` files from other writers.
    """

    name: str
    table: str
    stored_schema: str
    required: tuple[tuple[str, ...], ...]
    batches_per_refresh: int
    files_per_refresh: int

    @property
    def key(self) -> str:
        return self.required[0][0]


TRENDS = Sink(
    name="trends",
    table="trend_updates",
    stored_schema=f"window {schemas.WINDOW}, word string, token string, count bigint",
    required=(("word", "token"), ("count",)),
    batches_per_refresh=1,
    files_per_refresh=5,
)
SENTIMENT = Sink(
    name="sentiment",
    table="sentiment_updates",
    stored_schema=f"window {schemas.WINDOW}, book string, avg_sentiment double",
    required=(("book",), ("avg_sentiment",)),
    batches_per_refresh=12,
    files_per_refresh=50,
)
SINKS = (TRENDS, SENTIMENT)


def file_status() -> Column:
    """Return ``USABLE`` for a listed file, or the first reason it cannot be used."""
    return F.expr(f"""CASE
        WHEN NOT endswith(file_path, '{SUFFIX}') THEN 'not_parquet'
        WHEN contains(file_path, '_temporary') THEN 'unfinished'
        WHEN size_bytes <= 0 THEN 'empty'
        WHEN NOT intact THEN '{DAMAGED}'
        ELSE '{USABLE}'
    END""")


def newest_first() -> list[Column]:
    """Return sort keys that order files by descending modification time, then by path."""
    return [F.col("modified_at").desc(), F.col("file_path")]


def _log_skipped_files(count: int, newest_path: str) -> None:
    log.warning("Skipping %d unreadable file(s); the newest is %s", count, newest_path)


class NewestRows(NamedTuple):
    """The rows in a folder's newest files, and the number of those files that were unreadable."""

    rows: DataFrame
    unreadable_files: int


@dataclass(frozen=True)
class ResultFiles:
    """A folder's file listing (``schemas.SINK_FILES``) and data rows, with ``file_id`` as the join key."""

    files: DataFrame
    rows: DataFrame

    def newest(self, count: int) -> NewestRows:
        """Return rows from the ``count`` newest committed files. Corrupt files are logged and count toward the limit.

        The files are selected once, eagerly, and their IDs are pushed down to the row scan as a filter.
        """
        committed_files = self.files.where(file_status().isin(USABLE, DAMAGED))
        newest_files = committed_files.orderBy(*newest_first()).take(count)
        if corrupt_paths := [
            file.file_path for file in newest_files if not file.intact
        ]:
            _log_skipped_files(len(corrupt_paths), corrupt_paths[0])
        rows = self.rows.where(
            F.col("file_id").isin(
                [file.file_id for file in newest_files if file.intact]
            )
        )
        return NewestRows(rows, len(corrupt_paths))

    def usable_files(self) -> DataFrame:
        """Filter the listing to usable files."""
        return self.files.where(file_status() == USABLE)

    def usable_rows(self) -> DataFrame:
        """Return the rows of usable files, each with its file's ``file_path`` and ``modified_at``."""
        files = self.usable_files().select("file_id", "file_path", "modified_at")
        return self.rows.join(files, "file_id")

    def report_damaged(self) -> int:
        """Log a warning if any corrupt files are skipped, and return their count."""
        corrupt_files = self.files.where(file_status() == DAMAGED)
        count, newest_path = corrupt_files.agg(
            F.count("*"), F.max_by("file_path", "modified_at")
        ).first()
        if count:
            _log_skipped_files(count, newest_path)
        return count


def recent_rows(
    spark: SparkSession,
    folder: str,
    sink: Sink,
    batches: int | None = None,
    files: int | None = None,
) -> NewestRows:
    """Read the newest complete ``batches`` in ``folder`` for a dashboard, keeping the latest value per key.

    Read the newest ``files`` instead if that count is given, or if another writer produced the folder
    and its batches cannot be identified. Both counts default to the sink's settings.
    """
    if files or not is_change_log(spark, folder):
        files = files or sink.files_per_refresh
        return scan_folder(spark, folder, sink, files).newest(files)
    keys = ["window", sink.key]
    batches = batches or sink.batches_per_refresh
    rows = read_last_batches(spark, folder, sink.stored_schema, keys, batches)
    return NewestRows(
        rows.withColumnsRenamed({"window": "time_window", "count": "word_count"}),
        unreadable_files=0,
    )


def scan_folder(
    spark: SparkSession,
    folder: str,
    sink: Sink,
    newest: int | None = None,
    since: datetime | None = None,
) -> ResultFiles:
    """Recursively scan the committed Parquet files under ``folder``.

    ``newest`` limits the scan to that many of the latest files, and ``since`` to files modified after that
    UTC time; no other file is opened. Column names are case-insensitive, and missing columns are null. A
    readable file without the sink's required columns raises ``ValueError``, as the folder holds other data.
    """
    options = {
        "recursiveFileLookup": True,
        "pathGlobFilter": f"*{SUFFIX}",
        "ignoreMissingFiles": True,
    }
    if since:
        options |= {
            "modifiedAfter": since.isoformat(timespec="seconds"),
            "timeZone": "UTC",
        }
    paths = [literal_pattern(folder)] if Location(spark, folder).exists() else []
    if paths and newest is not None:
        # Every batch writes a file, but list one extra batch because the latest may still be running.
        paths = [
            literal_pattern(batch)
            for batch in list_latest_batches(spark, folder, newest + 1)
        ] or paths
        sorted_files = (
            _list_files(spark, paths, options)
            .select("file_path", "modified_at")
            .orderBy(*newest_first())
        )
        paths = [literal_pattern(file.file_path) for file in sorted_files.take(newest)]
    empty_df = create_local_df(spark, [], schemas.TABLES[sink.table])
    if not paths:
        return ResultFiles(create_local_df(spark, [], schemas.SINK_FILES), empty_df)

    with settings(spark, listing_defaults(spark)):
        raw_df = (
            spark.read.schema(sink.stored_schema)
            .options(**_TOLERANT_SCAN_OPTIONS, **options)
            .parquet(*paths)
        )
    rows = raw_df.select(F.xxhash64("_metadata.file_path"), "*").toDF(*empty_df.columns)
    files = materialize(_with_integrity_info(_list_files(spark, paths, options), rows))
    _check_required_columns(files, sink)
    sink_name = F.lit(sink.name).alias("sink")
    return ResultFiles(
        files.select(
            "file_id", sink_name, "file_path", "modified_at", "size_bytes", "intact"
        ),
        rows,
    )


def list_all_files(spark: SparkSession, folder: str, sink: Sink) -> DataFrame:
    """List all files under ``folder``, including those that a scan never opens."""
    entries = list_files_recursive(spark, folder).withColumnRenamed("path", "file_path")
    scanned_files = scan_folder(spark, folder, sink).files.select(
        "file_path", "file_id", "intact"
    )
    return entries.join(scanned_files, "file_path", "left").select(
        F.coalesce("file_id", F.xxhash64("file_path")).alias("file_id"),
        F.lit(sink.name).alias("sink"),
        "file_path",
        timestamp_to_ntz(F.timestamp_millis("modified_millis")).alias("modified_at"),
        "size_bytes",
        F.coalesce("intact", F.lit(False)).alias("intact"),
    )


def _list_files(
    spark: SparkSession, paths: list[str], options: dict[str, bool | str]
) -> DataFrame:
    with settings(spark, listing_defaults(spark)):
        files = spark.read.load(paths, format="binaryFile", **options)
    return files.where(
        (F.col("length") > 0) & ~F.col("path").contains("_temporary")
    ).select(
        F.xxhash64("_metadata.file_path").alias("file_id"),
        F.col("path").alias("file_path"),
        timestamp_to_ntz("modificationTime").alias("modified_at"),
        F.col("length").alias("size_bytes"),
        F.col("_metadata.file_path").alias("url"),
    )


def _with_integrity_info(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Add each file's ``column_names`` and an ``intact`` flag, true if the rows read match the footer's row count.

    Spark ignores corruption, but keeps the rows read before it and does not report the affected file.
    """
    ship_package(files.sparkSession)
    footer_udf = F.arrow_udf(
        _read_footers, "column_names array<string>, stored_rows bigint"
    )
    # The digest is computed only to force the scan to decode every column.
    stats = rows.groupBy("file_id").agg(
        F.count("*").alias("read_rows"), F.max(F.hash(*rows.columns)).alias("digest")
    )
    return (
        files.withColumn("footer", footer_udf("url"))
        .select(*files.columns, "footer.*")
        .join(stats, "file_id", "left")
        .withColumn(
            "intact", F.col("stored_rows").eqNullSafe(F.zeroifnull("read_rows"))
        )
    )


def _read_footers(urls: pa.Array) -> pa.Array:
    """Read the lowercased column names and row count from each file's footer, or nulls if it is unreadable."""
    footers = []
    for url in urls.to_pylist():
        filesystem, path = resolve_arrow_path(unquote(url))
        try:
            metadata = pq.read_metadata(path, filesystem=filesystem)
            footers.append(
                (
                    [name.lower() for name in metadata.schema.to_arrow_schema().names],
                    metadata.num_rows,
                )
            )
        except (pa.ArrowException, OSError):
            footers.append((None, None))
    return pa.array(
        footers,
        pa.struct({"column_names": pa.list_(pa.string()), "stored_rows": pa.int64()}),
    )


def _check_required_columns(files: DataFrame, sink: Sink) -> None:
    has_required_columns = F.lit(True)
    for names in sink.required:
        has_required_columns &= F.arrays_overlap("column_names", F.lit(list(names)))
    invalid_file = files.where(~has_required_columns).first()
    if invalid_file:
        expected = ", ".join(" or ".join(names) for names in sink.required)
        raise ValueError(
            f"{invalid_file.file_path} has columns {invalid_file.column_names}; expected {expected}"
        )
