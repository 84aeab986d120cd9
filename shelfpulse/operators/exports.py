"""Validation and conversion of review exports, as CSV records or as rows of the merged table."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfpulse.functions import csv_text
from shelfpulse.functions.payloads import fill_missing_text
from shelfpulse.functions.times import EPOCH, SECOND, from_epoch_micros
from shelfpulse.operators.lookup import LookupTable
from shelfpulse.operators.ranking import add_row_numbers
from shelfpulse.storage.scratch import materialize

# Column names in an export's header.
TITLE = "Title"
REVIEWER = "reviewer"
SCORE = "review/score"
TIME = "review/time"
CATEGORY = "category"
TEXT = "review/text"

FILE_OK = "ok"
TOO_MANY_CELLS = "too_many_cells"
CHUNK_SIZE = 200
PROGRESS_STEP = 1000


def _extra_cell_count() -> Column:
    return F.array_size("cells") - F.array_size("header")


def has_too_many_cells() -> Column:
    """Check whether a record has more cells than its header, which makes all its values unreliable."""
    return _extra_cell_count() > 0


def file_status() -> Column:
    """Return the validation status of a record's file. Only ``FILE_OK`` files can be published."""
    has_required_columns = F.array_contains("header", TITLE) & F.array_contains(
        "header", TEXT
    )
    return (
        F.when(F.col("header").isNull(), "empty")
        .when(~has_required_columns, "missing_column")
        .otherwise(FILE_OK)
    )


def skip_reason() -> Column:
    """Return the reason a record is skipped, or null if it is publishable."""
    return F.coalesce(
        F.nullif(file_status(), F.lit(FILE_OK)),
        F.when(has_too_many_cells(), TOO_MANY_CELLS),
    )


def with_cell_columns(records: DataFrame, **header_names: str) -> DataFrame:
    """Extract cell text into a column for each ``column=header_name``, using null if empty or missing."""
    header, cells = F.col("header"), F.col("cells")
    # Use two projections so each cell is looked up once, however often unquoting references it.
    raw_cells = {
        column: csv_text.get_cell_by_name(header, cells, name)
        for column, name in header_names.items()
    }
    return records.withColumns(raw_cells).withColumns(
        {column: csv_text.unquote_cell(F.col(column)) for column in raw_cells}
    )


def to_typed_reviews(records: DataFrame) -> DataFrame:
    """Convert CSV records to the schema of the merged table.

    Records with too many cells are flagged as ``quarantined`` and keep their raw text in ``record``.
    """
    epoch_seconds = F.col("reviewed_at")
    is_valid_timestamp = epoch_seconds.between(
        (datetime.min - EPOCH) // SECOND, (datetime.max - EPOCH) // SECOND
    )
    extracted = with_cell_columns(
        records,
        title=TITLE,
        reviewer=REVIEWER,
        score=SCORE,
        time=TIME,
        category=CATEGORY,
        review_text=TEXT,
    )
    return (
        extracted.where(F.col("record").isNotNull())
        .select(
            "file_name",
            "title",
            "reviewer",
            csv_text.parse_integer(F.col("score"), "int").alias("stars"),
            csv_text.parse_integer(F.col("time"), "bigint").alias("reviewed_at"),
            "category",
            "review_text",
            has_too_many_cells().alias("quarantined"),
            F.when(has_too_many_cells(), F.col("record")).alias("record"),
        )
        .withColumn(
            "reviewed_at",
            from_epoch_micros(F.when(is_valid_timestamp, epoch_seconds) * 1_000_000),
        )
    )


def audit_files(records: DataFrame, *file_columns: str) -> DataFrame:
    """Return each file's ``status`` and its counts of short, long and publishable records."""
    counts = records.groupBy(*file_columns, file_status().alias("status")).agg(
        F.count("record").alias("records"),
        F.count_if(_extra_cell_count() < 0).alias("short_records"),
        F.count_if(has_too_many_cells()).alias("long_records"),
    )
    publishable_count = F.when(
        F.col("status") == FILE_OK, F.col("records") - F.col("long_records")
    )
    return counts.withColumn("publishable", publishable_count.otherwise(0))


def mark_duplicate_files(files: DataFrame) -> DataFrame:
    """Replace ``digest`` with ``copy_of``: the lowest ``export_id`` with that digest, or null for originals."""
    files = materialize(files)
    originals = LookupTable(
        files.groupBy("digest").agg(F.min("export_id").alias("copy_of")), ["digest"]
    )
    joined = originals.join(files, spread_by="export_id")
    return joined.withColumn("copy_of", F.nullif("copy_of", "export_id")).drop("digest")


def chunk_progress(
    export: DataFrame, chunk_size: int = CHUNK_SIZE, progress_step: int = PROGRESS_STEP
) -> DataFrame:
    """Compute per-chunk and cumulative counts for sending ``export`` in ``row_id`` order."""
    numbered = add_row_numbers(export.select("row_id"), ["row_id"], "position")
    return (
        numbered.groupBy(
            F.expr(f"(position - 1) div {chunk_size:d} + 1").alias("chunk_no")
        )
        .agg(
            F.min("row_id").alias("first_row_id"),
            F.max("row_id").alias("last_row_id"),
            F.count("*").alias("sent"),
            F.max("position").alias("total_sent"),
        )
        .withColumn("progress_mark", F.col("total_sent") % progress_step == 0)
    )


def reconcile(export: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return the (book, review) pairs whose counts differ between the export and the topic."""
    exported = export.select(
        fill_missing_text(F.col("title")).alias("book"),
        fill_missing_text(F.col("review_text")).alias("review"),
        F.lit(True).alias("exported"),
    )
    received = reviews.select("book", "review", F.lit(False).alias("exported")).dropna()
    expected = F.col("expected")
    delivered = F.col("delivered")
    status = (
        F.when(expected == 0, "unexpected")
        .when(delivered < expected, "lost")
        .otherwise("duplicated")
    )
    return (
        exported.unionByName(received)
        .groupBy("book", "review")
        .agg(
            F.count_if("exported").alias("expected"),
            F.count_if(~F.col("exported")).alias("delivered"),
        )
        .where(expected != delivered)
        .withColumn("status", status)
    )
