"""Serialization of message payloads: UTF-8 JSON objects with ``book`` and ``review`` fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfpulse import schemas

# Export values treated as missing, and the placeholder that replaces them in messages.
MISSING_MARKERS = ("", "NA", "N/A", "n/a", "None", "null", "NULL", "NaN")
MISSING_TEXT = "nan"


def fill_missing_text(cell: Column) -> Column:
    """Replace nulls and missing-value markers with the string ``nan``."""
    return F.when(cell.isNull() | cell.isin(*MISSING_MARKERS), MISSING_TEXT).otherwise(
        cell
    )


def encode_payload(title: Column, review_text: Column) -> Column:
    """Serialize an export record's title and review text to JSON bytes."""
    fields = F.struct(
        fill_missing_text(title).alias("book"),
        fill_missing_text(review_text).alias("review"),
    )
    return F.to_json(fields).cast("binary")


def decode_payload(payload: Column) -> Column:
    """Parse a payload into a struct of ``book``, ``review`` and ``unreadable``.

    The corrupt-record field ``unreadable`` is null if and only if the payload is a complete JSON
    object. When it is set, the other two fields are null.
    """
    schema = f"struct<{schemas.PAYLOAD}, unreadable string>"
    # By default, Spark treats strings longer than 20 million characters as corrupt records.
    options = {
        "columnNameOfCorruptRecord": "unreadable",
        "maxStringLen": str(2**31 - 1),
    }
    parsed = F.from_json(payload.cast("string"), schema, options)
    return F.coalesce(
        parsed, F.struct(F.lit(None), F.lit(None), F.lit("")).cast(schema)
    )
