"""Many-to-one lookup joins that handle heavily skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from shelfpulse.session import get_shuffle_partitions
from shelfpulse.storage.scratch import materialize

BROADCAST_BYTES_SETTING = "spark.shelfpulse.lookup.broadcastBytes"
STREAM_SALTS_SETTING = "spark.shelfpulse.lookup.streamSalts"
DEFAULT_BROADCAST_BYTES = 128 * 2**20
DEFAULT_STREAM_SALTS = 32


class LookupTable:
    """A materialized table with one row per key that can be joined to batch and streaming DataFrames.

    It is broadcast if its measured size is within the threshold. Otherwise the join is salted: a hot
    key's rows are spread over several shuffle partitions, and its lookup row is replicated to each.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        observation = Observation()
        json_bytes = F.sum(F.octet_length(F.to_json(F.struct(*table.columns)))).alias(
            "bytes"
        )
        broadcast_threshold = int(
            table.sparkSession.conf.get(
                BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)
            )
        )
        self.table = materialize(
            table.observe(observation, json_bytes, F.count("*").alias("rows"))
        )
        self.rows: int = observation.get["rows"]
        self.bytes: int = observation.get["bytes"] or 0
        self.is_small = self.bytes <= broadcast_threshold
        self._keys = keys

    def join(
        self, df: DataFrame, spread_by: str, how: str = "inner", **renames: str
    ) -> DataFrame:
        """Join ``df`` to the table, applying ``renames`` (old name = new name) to the table's columns.

        ``how`` is ``inner`` or ``left``. ``spread_by`` is the column of ``df`` hashed to compute the
        salt, and should vary within a hot key.
        """
        table = self.table.withColumnsRenamed(renames)
        keys = [renames.get(key, key) for key in self._keys]
        if self.is_small:
            return df.join(F.broadcast(table), keys, how)
        df, table = _with_salt_counts(df, table, keys)
        salted = df.withColumn("_salt", F.pmod(F.hash(spread_by), "_salts")).drop(
            "_salts"
        )
        replicated = table.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
        ).drop("_salts")
        return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def _with_salt_counts(
    df: DataFrame, table: DataFrame, keys: Sequence[str]
) -> list[DataFrame]:
    """Add ``_salts``, the number of salt buckets for each row's key, to both sides of the join.

    A key gets one bucket per shuffle partition its rows would fill. There are fewer hot keys (those
    with more than one bucket) than partitions, so they are safe to broadcast. Streams cannot be
    counted, so they use the same bucket count for every key.
    """
    spark = df.sparkSession
    if df.isStreaming:
        stream_salt_count = int(
            spark.conf.get(STREAM_SALTS_SETTING, str(DEFAULT_STREAM_SALTS))
        )
        return [
            side.withColumn("_salts", F.lit(stream_salt_count)) for side in (df, table)
        ]

    key_hash = F.xxhash64(*keys).alias("_key")
    key_counts = df.groupBy(key_hash).count()
    row_fraction = F.col("count") / key_counts.agg(F.sum("count")).scalar()
    salt_count = (
        F.ceil(row_fraction * get_shuffle_partitions(spark)).cast("int").alias("_salts")
    )
    hot_keys = F.broadcast(
        materialize(key_counts.select("_key", salt_count).where(F.col("_salts") > 1))
    )
    return [
        side.select("*", key_hash)
        .join(hot_keys, "_key", "left")
        .fillna({"_salts": 1})
        .drop("_key")
        for side in (df, table)
    ]
