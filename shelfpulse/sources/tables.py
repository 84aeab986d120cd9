"""Read input tables from a folder, where each is a file or subfolder named ``<name>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfpulse import schemas
from shelfpulse.functions.polarity import Lexicon
from shelfpulse.operators.messages import decode_messages
from shelfpulse.sources.result_folders import ResultFiles, Sink
from shelfpulse.sources.topics import FolderTopic
from shelfpulse.sources.word_lists import StopWords, load_lexicon, load_stop_words


@dataclass(frozen=True)
class Tables:
    """Reads the tables defined in ``schemas.TABLES`` from ``folder``."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return self.spark.read.schema(schemas.TABLES[name]).parquet(self._path(name))

    def read_texts(self, name: str) -> DataFrame:
        """Read a table for text processing, repartitioning if needed to use the available cores."""
        table = self.read(name)
        return spread(table, like=table)

    def reviews(self) -> DataFrame:
        """Read the retained topic, with ``book`` and ``review`` decoded."""
        return decode_messages(self.read_texts("review_messages"))

    def topic(self) -> FolderTopic:
        """Return the retained review messages as a folder topic."""
        return FolderTopic(self._path("review_messages"))

    def message_stream(self) -> DataFrame:
        """Read the retained topic as a stream.

        All messages are available when a job starts and form its first batch, so there is no late data.
        """
        table = self.read("review_messages")
        return spread(self.topic().stream(self.spark), like=table)

    def result_files(self, sink: Sink) -> ResultFiles:
        """Read the archived file listing and rows of a job's output folder."""
        listing = self.read("sink_files")
        return ResultFiles(
            listing.where(listing.sink == sink.name), self.read(sink.table)
        )

    def stop_words(self) -> StopWords:
        return load_stop_words(self.read("stop_words"))

    def lexicon(self) -> Lexicon:
        return load_lexicon(self.read("sentiment_lexicon"))

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"


def spread(df: DataFrame, like: DataFrame) -> DataFrame:
    """Repartition ``df`` only if scanning the table ``like`` would leave at least half the cores idle."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_tasks = like.rdd.getNumPartitions()
    if num_cores // 2 < num_tasks <= 2 * num_cores:
        # Count non-empty partitions: Spark still splits a file with few row groups, leaving most splits empty.
        num_tasks = like.select(F.spark_partition_id()).distinct().count()
    return (
        df if num_tasks > num_cores // 2 else df.repartition(num_cores, like.columns[0])
    )
