"""Small synthetic corpora and helpers for the tests."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shelfpulse.storage.parquet import create_local_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "a",
    "it's  they'll\n\n  spaced   out 　 here,there. 12,5%! ",
    "café, naïve! İstanbul ßẞ ǅ é. à\u0085 é  b\x1c c",
    "日本語のテキスト。 Привет, мир! 📚👩‍👩‍👧 \x00�",
    "before <|endoftext|> after<|endoftext|><|endoftext|>\n<|endoftext",
    "x" * 30_000,
    "long and winding. " * 20_000,
]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of the texts with a sequential ``doc_id`` starting at 0."""
    return create_local_df(spark, enumerate(texts), "doc_id bigint, text string")


def collect_ordered_values(df: DataFrame, column: str) -> list:
    """Collect a column's values in ascending ``doc_id`` order."""
    return df.select("doc_id", column).toArrow().sort_by("doc_id")[column].to_pylist()


def random_text(
    rng: random.Random, num_words: int, syllables: str = "ka lo mi ren tu sha vo nel"
) -> str:
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the corpus tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(query).to_arrow_table()
