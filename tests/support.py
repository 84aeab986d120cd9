"""Helpers for building small test inputs and comparing results."""

import io
import itertools
import json
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from shelfpulse import schemas
from shelfpulse.functions.polarity import Lexicon
from shelfpulse.sources.topics import FolderTopic
from shelfpulse.storage.parquet import create_local_df

# Start of daylight saving time in the test time zone: clocks skip from 02:00 to 03:00.
BASE_TIME = datetime(2024, 3, 10, 2, 0)

LEXICON = Lexicon(
    polarities={"good": 0.5, "great": 1.0, "bad": -0.5, "awful": -1.0, "plain": 0.0},
    modifiers={"not": -0.5, "very": 1.5},
)
STOP_WORDS = frozenset({"the", "and"})

_TIMESTAMP_TYPE = pa.timestamp("us")
WINDOW_TYPE = pa.struct([("start", _TIMESTAMP_TYPE), ("end", _TIMESTAMP_TYPE)])
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "double": pa.float64(),
    "timestamp_ntz": _TIMESTAMP_TYPE,
    "window": WINDOW_TYPE,
}


def at(minutes: float, seconds: float = 0) -> datetime:
    """Return ``BASE_TIME`` plus the given offset."""
    return BASE_TIME + timedelta(minutes=minutes, seconds=seconds)


def payload(review: object, book: object = "Dune") -> bytes:
    return json.dumps({"book": book, "review": review}).encode()


def to_arrow_table(table_name: str, rows: Iterable[Sequence]) -> pa.Table:
    """Convert rows to an Arrow table with the schema of the named input table."""
    columns = (
        column.split()
        for column in schemas.TABLES[table_name]
        .replace(schemas.WINDOW, "window")
        .split(",")
    )
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(tables_dir: Path, **rows: Iterable[Sequence]) -> str:
    """Write all input tables to ``tables_dir`` as Parquet; omitted tables are written empty."""
    for table_name in schemas.TABLES:
        pq.write_table(
            to_arrow_table(table_name, rows.get(table_name, [])),
            tables_dir / f"{table_name}.parquet",
        )
    return str(tables_dir)


def create_reviews_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return create_local_df(spark, enumerate(texts), "message_id bigint, review string")


class FakeBroker:
    """A directory-backed topic that lets tests publish messages with explicit timestamps."""

    def __init__(self, folder: Path):
        folder.mkdir(parents=True, exist_ok=True)
        self.folder = folder
        self.topic = FolderTopic(str(folder))
        self._offsets = itertools.count()

    def send(self, *messages: tuple[datetime, bytes | None]) -> Path:
        """Append ``(sent_at, payload)`` pairs to the topic as one Parquet file and return its path."""
        rows = [
            (offset, "book_reviews", 0, offset, None, body, sent_at, at(100))
            for (sent_at, body), offset in zip(messages, self._offsets)
        ]
        path = self.folder / f"from-{rows[0][0]}.parquet"
        pq.write_table(to_arrow_table("review_messages", rows), path)
        return path


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain``."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def run_sql(tables_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query over the Parquet tables in ``tables_dir``."""
    with duckdb.connect() as connection:
        for table_name in schemas.TABLES:
            connection.read_parquet(f"{tables_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return connection.sql(query).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding error."""
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in actual.column_names if name not in float_columns]
    sort_keys = [(name, "ascending") for name in exact_columns + float_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    assert (
        actual.select(exact_columns).to_pylist()
        == expected.select(exact_columns).to_pylist()
    )
    for name in float_columns:
        assert actual[name].is_null().equals(expected[name].is_null())
        np.testing.assert_allclose(
            actual[name].to_numpy(), expected[name].to_numpy(), rtol=1e-9, atol=1e-14
        )
