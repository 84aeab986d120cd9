"""Readers for CSV review exports, where each file has its own header.

The readers return one row per record: the file's ``header`` (trimmed column names), the original
``record`` text, its raw ``cells`` and a ``place`` sort key that preserves file order. A file without
records yields one row with a null ``record``; if it has no header line, ``header`` is null too.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfpulse.functions import arrays, csv_text
from shelfpulse.operators.lookup import LookupTable
from shelfpulse.session import listing_defaults, settings
from shelfpulse.sources.large_csv import assemble_records
from shelfpulse.storage.files import literal_pattern
from shelfpulse.storage.listing import list_empty_files

WHOLE_FILE_BYTES = 32 * 2**20


def read_records(
    spark: SparkSession, paths: Sequence[str], whole_file_bytes: int = WHOLE_FILE_BYTES
) -> DataFrame:
    """Read the records of all files at or under ``paths``, each with its ``file_name``.

    Files of up to ``whole_file_bytes`` are read and parsed by a single task. Larger files are
    split across tasks, which requires a scratch table. Zero-byte files are not
    scanned; see :func:`read_exports`.
    """
    is_small = F.col("_metadata.file_size") <= whole_file_bytes
    with settings(spark, listing_defaults(spark)):
        small_files = spark.read.text(
            list(paths), wholetext=True, recursiveFileLookup=True
        ).where(is_small)
        lines = spark.read.text(
            list(paths), lineSep="\n", recursiveFileLookup=True
        ).where(~is_small)
    file_name = _file_name(F.col("_metadata.file_path")).alias("file_name")
    records = split_records(
        small_files.select(file_name, F.col("value").alias("csv_text"))
    )
    return (
        records if lines.isEmpty() else records.unionByName(_records_from_lines(lines))
    )


def read_exports(spark: SparkSession, path: str) -> DataFrame:
    """Read one file or folder with :func:`read_records`, adding a row for each zero-byte file."""
    records = read_records(spark, [literal_pattern(path)])
    empty_files = list_empty_files(spark, path).select(
        _file_name(F.col("url")).alias("file_name")
    )
    return records.unionByName(empty_files, allowMissingColumns=True)


def split_records(files: DataFrame) -> DataFrame:
    """Split each file's ``csv_text`` into records, preserving the other columns."""
    passthrough_cols = files.drop("csv_text").columns
    text = csv_text.strip_bom(F.col("csv_text"))
    return (
        files.select(
            *passthrough_cols,
            arrays.evaluate_once(csv_text.records(text)).alias("records"),
        )
        .select(
            *passthrough_cols,
            arrays.evaluate_once(csv_text.parse_header(F.get("records", 0))).alias(
                "header"
            ),
            F.slice("records", 2, F.size("records")).alias("records"),
        )
        .select(
            *passthrough_cols, "header", arrays.posexplode_outer_as("records", "record")
        )
        .select(
            *passthrough_cols, "header", _record_position(F.lit(0), F.lit(0)), "record"
        )
        .select("*", _parse_cells())
    )


def unpack_files(files: DataFrame, folder: str) -> None:
    """Write each archived export (``schemas.REVIEW_FILES``) to its own ``export_id=N`` partition folder.

    Original file names may be too long for a path or not unique. The readers therefore identify an
    export by its partition folder, and :func:`with_archived_names` restores the original name.
    """
    files.select("export_id", "csv_text").write.partitionBy("export_id").text(folder)


def with_archived_names(df: DataFrame, files: DataFrame, spread_by: str) -> DataFrame:
    """Restore the original ``file_name`` on rows from unpacked ``files``. ``spread_by`` should vary within a file."""
    file_names = files.select(
        F.format_string("export_id=%d", "export_id").alias("unpacked_as"), "file_name"
    )
    joined = LookupTable(file_names, ["unpacked_as"]).join(
        df.withColumnRenamed("file_name", "unpacked_as"), spread_by
    )
    return joined.select(*df.columns)


def _file_name(url: Column) -> Column:
    """Return the partition folder name for an unpacked export, or the base name for any other file."""
    base_name = F.try_url_decode(
        F.replace(F.substring_index(url, "/", -1), F.lit("+"), F.lit("%2B"))
    )
    return F.coalesce(
        F.nullif(
            F.regexp_extract(url, r"/(export_id=-?\d+)/part-[^/]+$", 1), F.lit("")
        ),
        base_name,
    )


def _parse_cells() -> Column:
    return arrays.evaluate_once(csv_text.split_raw_cells(F.col("record"))).alias(
        "cells"
    )


def _record_position(split: Column, line: Column) -> Column:
    return F.array(split, line, F.col("position")).cast("array<bigint>").alias("place")


def _records_from_lines(lines: DataFrame) -> DataFrame:
    """Parse records from the lines of files that were split across tasks."""
    raw_records = assemble_records(lines)

    def parse_records(text: Column) -> Column:
        return csv_text.records(F.concat(text, F.lit("\n")))

    file_headers = raw_records.groupBy("url").agg(
        _file_name(F.col("url")).alias("file_name"),
        csv_text.parse_header(F.get(parse_records(F.min_by("text", "start")), 0)).alias(
            "header"
        ),
        F.min("start").alias("header_start"),
        (F.count("*") == 1).alias("header_only"),
    )
    is_header = F.col("start") == F.col("header_start")
    return (
        LookupTable(file_headers, ["url"])
        .join(raw_records, spread_by="start")
        .where(~is_header | F.col("header_only"))
        .withColumn("records", F.when(~is_header, parse_records(F.col("text"))))
        .select(
            "file_name",
            "header",
            "start",
            arrays.posexplode_outer_as("records", "record"),
        )
        .select(
            "file_name",
            "header",
            _record_position(F.col("start.split"), F.col("start.line")),
            "record",
        )
        .select("*", _parse_cells())
    )
