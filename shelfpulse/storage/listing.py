"""Distributed listing of the files Spark scans skip, for directory trees too large to walk in one process."""

from collections.abc import Iterator
from functools import cache
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, SubTreeFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfpulse.session import listing_defaults, settings
from shelfpulse.shipping import ship_package
from shelfpulse.storage.files import Location, literal_pattern
from shelfpulse.storage.parquet import create_local_df
from shelfpulse.storage.scratch import materialize

_ENTRY_SCHEMA = (
    "path string, modified_millis bigint, size_bytes bigint, is_file boolean"
)
# Maps Hadoop URI schemes to their Arrow equivalents where they differ.
_ARROW_SCHEMES = {"s3a": "s3"}


def list_empty_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``url`` of each zero-byte file at or under ``path``. Spark lists these but does not scan them.

    Uses Spark's own file listing, which is distributed for large trees and never passes through Python.
    """
    with settings(spark, listing_defaults(spark)):
        files_df = spark.read.load(
            literal_pattern(path), format="binaryFile", recursiveFileLookup=True
        )
    iterator_utils = getattr(
        spark._jvm, "org.apache.commons.collections4.IteratorUtils"
    )
    urls = iterator_utils.toList(
        iterator_utils.arrayIterator(files_df._jdf.inputFiles())
    )
    listing = spark._jsparkSession.createDataset(
        urls, getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    )
    listing = DataFrame(listing.toDF(), spark).select(
        F.replace("value", F.lit(":///"), F.lit(":/")).alias("url")
    )
    return listing.join(
        files_df.select(F.col("_metadata.file_path").alias("url")), "url", "left_anti"
    )


def list_files_recursive(spark: SparkSession, path: str) -> DataFrame:
    """Return ``path, modified_millis, size_bytes`` for all files under ``path``, including hidden and empty ones.

    The tree is traversed breadth-first, with each level's directories listed in parallel.
    """
    ship_package(spark)
    files_df = create_local_df(spark, [], _ENTRY_SCHEMA)
    dirs_df = create_local_df(spark, [(Location(spark, path).uri(),)], "path string")
    while not dirs_df.isEmpty():
        repartitioned_df = dirs_df.repartition(
            spark.sparkContext.defaultParallelism, "path"
        )
        entries_df = materialize(
            repartitioned_df.mapInArrow(_list_children, _ENTRY_SCHEMA)
        )
        files_df = files_df.union(entries_df.where("is_file"))
        dirs_df = entries_df.where("NOT is_file")
    return files_df.drop("is_file")


def resolve_arrow_path(uri: str) -> tuple[FileSystem, str]:
    """Resolve ``uri`` to an Arrow file system and relative path. Python workers cannot use Hadoop file systems."""
    scheme, authority, *_ = urlsplit(uri)
    relative_path = (
        uri.removeprefix(f"{scheme}:").removeprefix(f"//{authority}").lstrip("/")
    )
    return (
        _get_file_system(_ARROW_SCHEMES.get(scheme, scheme), authority),
        relative_path,
    )


@cache
def _get_file_system(scheme: str, authority: str) -> FileSystem:
    fs, root = FileSystem.from_uri(f"{scheme}://{authority}/")
    return SubTreeFileSystem(root, fs)


def _list_children(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for dir_uri in batch["path"].to_pylist():
            fs, path = resolve_arrow_path(dir_uri)
            entries = [
                (
                    f"{dir_uri}/{entry.base_name}",
                    (entry.mtime_ns or 0) // 10**6,
                    entry.size or 0,
                    entry.is_file,
                )
                for entry in fs.get_file_info(FileSelector(path, allow_not_found=True))
            ]
            if entries:
                yield pa.record_batch(
                    list(zip(*entries)),
                    ["path", "modified_millis", "size_bytes", "is_file"],
                )
