"""Helpers for reading and writing unpartitioned and partitioned Parquet tables."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfpulse.session import listing_defaults, settings
from shelfpulse.storage.files import Location

SUCCESS_MARKER = "_SUCCESS"


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small metadata DataFrame from local rows without starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the table at ``path``, or return an empty DataFrame if the path does not exist."""
    if not Location(spark, path).exists():
        return create_local_df(spark, [], schema)
    with settings(spark, listing_defaults(spark)):
        return spark.read.schema(schema).parquet(path)


def write_with_success_marker(
    df: DataFrame, path: str, *partition_columns: str, **options: int | str
) -> None:
    """Write ``df`` to a new directory, adding ``SUCCESS_MARKER`` only when the write completes."""
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    writer.options(**options).partitionBy(*partition_columns).parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_column: str) -> None:
    """Overwrite the partitions present in ``df``, leaving all others unchanged."""
    (
        df.hint("rebalance", partition_column)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_column)
        .parquet(path)
    )
