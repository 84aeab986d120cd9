"""Incrementally load review CSV files into a typed table, ingesting each file once."""

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.operators import exports
from shelfpulse.session import listing_defaults, settings
from shelfpulse.sources import review_csv
from shelfpulse.storage.change_log import change_log_writer, read_changes
from shelfpulse.storage.files import literal_pattern
from shelfpulse.storage.scratch import temporary_tables
from shelfpulse.streaming.runner import Deployment, start_foreach_batch

RECORDS_SCHEMA = """
    file_name string, title string, reviewer string, stars int, reviewed_at timestamp_ntz,
    category string, review_text string, quarantined boolean, record string
"""
FILES_PER_BATCH = 10_000

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def load_new_files(
    spark: SparkSession, input_dir: str, output_path: str, checkpoint_path: str
) -> None:
    """Append files under ``input_dir`` that are not yet in the checkpoint to the table at ``output_path``.

    Records with more fields than their header are quarantined; see :func:`read_quarantined`.
    """
    write_batch = change_log_writer(spark, output_path, checkpoint_path)

    @temporary_tables()
    def load_batch(files_df: DataFrame, batch_id: int) -> None:
        # Safe to collect: a batch has at most FILES_PER_BATCH paths.
        paths = [literal_pattern(file.path) for file in files_df.collect()]
        if paths:
            write_batch(
                exports.to_typed_reviews(review_csv.read_records(spark, paths)),
                batch_id,
            )

    # The stream is only used to discover paths; its checkpoint tracks which files have been loaded.
    file_stream = spark.readStream.load(
        input_dir,
        format="binaryFile",
        schema=_BINARY_FILE_SCHEMA,
        recursiveFileLookup=True,
        maxFilesPerTrigger=FILES_PER_BATCH,
        maxFileAge="36500d",
    )
    deployment = Deployment(output_path, checkpoint_path, trigger=None)
    with settings(spark, listing_defaults(spark)):
        start_foreach_batch(
            file_stream.select("path"), deployment, load_batch, mode="append"
        ).awaitTermination()


def read_loaded(spark: SparkSession, output_path: str) -> DataFrame:
    """Return all records loaded so far, excluding quarantined ones."""
    valid_df = read_changes(spark, output_path, RECORDS_SCHEMA).where("NOT quarantined")
    return valid_df.drop("quarantined", "record", "generation", "batch_id")


def read_quarantined(spark: SparkSession, output_path: str) -> DataFrame:
    """Return the file name and raw text of each quarantined record."""
    return (
        read_changes(spark, output_path, RECORDS_SCHEMA)
        .where("quarantined")
        .select("file_name", "record")
    )
