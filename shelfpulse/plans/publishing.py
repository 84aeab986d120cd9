"""Reports on loading review exports and publishing them to the topic."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfpulse import schemas
from shelfpulse.jobs import end_to_end, load, publish
from shelfpulse.operators import exports
from shelfpulse.operators.lookup import LookupTable
from shelfpulse.operators.messages import decode_messages
from shelfpulse.sources import review_csv
from shelfpulse.sources.tables import Tables
from shelfpulse.sources.topics import FolderTopic
from shelfpulse.storage.scratch import create_scratch_folder

PACED_DELIVERIES = 5


def _unpack_exports(tables: Tables, home: str) -> str:
    """Unpack the archived exports into CSV input files for the jobs and return their directory."""
    exports_dir = f"{home}/exports"
    review_csv.unpack_files(tables.read_texts("review_files"), exports_dir)
    return exports_dir


def publish_review_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the CSV exports and return the decoded messages from the topic."""
    scratch_dir = create_scratch_folder(spark, "publish")
    topic = FolderTopic(f"{scratch_dir}/topic")
    publish.publish_files(
        spark,
        _unpack_exports(Tables(spark, tables_dir), scratch_dir),
        topic,
        f"{scratch_dir}/reports",
    )
    return decode_messages(topic.read(spark)).select("book", "review")


def skipped_export_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the CSV exports and return the skipped records and files, each with a reason."""
    tables = Tables(spark, tables_dir)
    scratch_dir = create_scratch_folder(spark, "publish")
    exports_dir = _unpack_exports(tables, scratch_dir)
    report = publish.publish_files(
        spark,
        exports_dir,
        FolderTopic(f"{scratch_dir}/topic"),
        f"{scratch_dir}/reports",
    )
    return review_csv.with_archived_names(
        spark.read.parquet(report.details), tables.read("review_files"), "record"
    )


def load_review_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the CSV exports into one typed table, regardless of column order, and return it."""
    tables = Tables(spark, tables_dir)
    scratch_dir = create_scratch_folder(spark, "load")
    load.load_new_files(
        spark,
        _unpack_exports(tables, scratch_dir),
        f"{scratch_dir}/output",
        f"{scratch_dir}/checkpoint",
    )
    loaded_df = load.read_loaded(spark, f"{scratch_dir}/output")
    return review_csv.with_archived_names(
        loaded_df, tables.read("review_files"), "review_text"
    )


def audit_review_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each CSV export's validation status, record counts and the export it duplicates, if any."""
    files_df = Tables(spark, tables_dir).read_texts("review_files")
    records_df = review_csv.split_records(
        files_df.select(
            "export_id", F.sha2("csv_text", 256).alias("digest"), "csv_text"
        )
    )
    return exports.mark_duplicate_files(
        exports.audit_files(records_df, "export_id", "digest")
    )


def publish_capped_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the export's first 50,000 records and return the messages with their ``row_id``."""
    topic = FolderTopic(f"{create_scratch_folder(spark, 'publish')}/topic")
    publish.publish_export(Tables(spark, tables_dir).read_texts("review_rows"), topic)
    messages_df = topic.read(spark, f"{schemas.MESSAGES}, row_id bigint")
    return decode_messages(messages_df).select("row_id", "book", "review")


def publish_with_live_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the full export in about five throttled batches and return each message with its batch's progress."""
    export_df = Tables(spark, tables_dir).read("review_rows")
    scratch_dir = create_scratch_folder(spark, "publish")
    topic = FolderTopic(f"{scratch_dir}/topic")
    progress_dir = f"{scratch_dir}/progress"
    batch_size = exports.CHUNK_SIZE * max(
        1, ceil(export_df.count() / (PACED_DELIVERIES * exports.CHUNK_SIZE))
    )
    publish.publish_paced(export_df, topic, progress_dir, batch_size)
    messages_df = decode_messages(
        topic.read(spark, f"{schemas.MESSAGES}, row_id bigint, delivery_no bigint")
    )
    progress_df = publish.read_progress(spark, progress_dir)
    joined_df = LookupTable(progress_df, ["delivery_no"]).join(
        messages_df, spread_by="row_id"
    )
    return joined_df.select("row_id", "book", "review", "sent_at", *progress_df.columns)


def publish_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the publisher's progress counters for each 200-record chunk of the full export."""
    return exports.chunk_progress(Tables(spark, tables_dir).read("review_rows"))


def reconcile_published_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconcile the export with the delivered messages and return lost, duplicated or unexpected reviews."""
    tables = Tables(spark, tables_dir)
    return exports.reconcile(tables.read("review_rows"), tables.reviews())


def review_files_end_to_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the CSV exports, run both streaming jobs on the topic, and aggregate their outputs."""
    tables = Tables(spark, tables_dir)
    scratch_dir = create_scratch_folder(spark, "system")
    exports_dir = _unpack_exports(tables, scratch_dir)
    topic = FolderTopic(f"{scratch_dir}/topic")
    end_to_end.run_pipeline(
        spark,
        exports_dir,
        topic,
        tables.stop_words().stream,
        tables.lexicon(),
        scratch_dir,
    )
    return end_to_end.read_totals(spark, scratch_dir)
