"""Compact the revisions in result folders into tables of latest values. Source files are not modified."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfpulse.functions.times import HOUR, period_start_micros
from shelfpulse.operators import revisions
from shelfpulse.sources.result_folders import ResultFiles
from shelfpulse.storage.versioned import KeyedTable, SnapshotTable

CURRENT_COUNTS_SCHEMA = """
    window_start timestamp_ntz, window_end timestamp_ntz, word string, word_count bigint,
    revisions bigint
"""
CURRENT_MEANS_SCHEMA = """
    window_start timestamp_ntz, book string, avg_sentiment double, file_id bigint, file_path string,
    modified_at timestamp_ntz
"""


class CompactedTrends:
    """Snapshot table at ``path`` with the latest count per window and word."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = SnapshotTable(spark, path, CURRENT_COUNTS_SCHEMA)

    def rebuild(self, result_files: ResultFiles) -> int:
        """Rebuild the table from a full trend folder and return the number of unreadable files."""
        unreadable_files = result_files.report_damaged()
        self._table.replace(revisions.current_counts(result_files).drop("file_id"))
        return unreadable_files

    def read(self) -> DataFrame:
        return self._table.read()


class SentimentTable:
    """Keyed table at ``path`` with the latest mean sentiment per window and book.

    Each row tracks its source file, so merges are idempotent and files may arrive out of order.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(
            spark,
            path,
            CURRENT_MEANS_SCHEMA,
            keys=["window_start", "book"],
            slice_by=period_start_micros("window_start", HOUR),
            precedence=revisions.revision_sort_key(-F.col("avg_sentiment")),
        )

    def merge(self, result_files: ResultFiles) -> int:
        """Upsert a batch of sentiment result files and return the number of unreadable files."""
        unreadable_files = result_files.report_damaged()
        self._table.upsert(revisions.current_means(result_files))
        return unreadable_files

    def read(self) -> DataFrame:
        return (
            self._table.read()
            .drop("file_path")
            .withColumnRenamed("modified_at", "updated_at")
        )
