"""Bounded, stratified sampling of labelled texts for classifier training."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfpulse.llm.batches import sliced_udf, sanitize_text
from shelfpulse.storage.scratch import materialize

_HASH_RANGE = 2**40
SAMPLE_TASKS = 16


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_column: str, size: int, text_column: str
) -> DataFrame:
    """Sample at most ``size`` distinct pairs of ``label`` and full ``text``, with an equal quota per label.

    ``labels`` is joined to ``docs`` on ``doc_id``; rows with a null id or label are ignored. The documents
    with the smallest id hashes are selected, so the sample is independent of partitioning. Ids are
    downsampled before ranking so that no task processes an entire class, and only the sampled texts
    are shuffled. Duplicate texts count once.
    """
    valid_labels = (
        labels.select("doc_id", F.col(label_column).alias("label")).dropna().distinct()
    )
    label_counts = dict(valid_labels.groupBy("label").count().limit(size + 1).collect())
    if len(label_counts) > size:
        raise ValueError(
            f"{label_column} has more different values than the {size} rows of the sample"
        )
    quota = size // max(len(label_counts), 1)
    class_size = F.create_map(
        *(F.lit(value) for pair in label_counts.items() for value in pair)
    )[F.col("label")]
    hash_fraction = F.pmod(F.xxhash64("doc_id"), F.lit(_HASH_RANGE)) / _HASH_RANGE
    candidates = (
        valid_labels.where(hash_fraction * class_size < 2 * quota + 100)
        if label_counts
        else valid_labels
    )
    rank = F.row_number().over(
        Window.partitionBy("label").orderBy(hash_fraction, "doc_id")
    )
    sampled_ids = candidates.withColumn("place", rank).where(F.col("place") <= quota)
    sampled = docs.select("doc_id", sanitize_text(text_column).alias("text")).join(
        F.broadcast(sampled_ids), "doc_id"
    )
    deduplicated = sampled.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    return materialize(
        deduplicated.select("label", "text")
        .repartition(SAMPLE_TASKS, "text")
        .distinct()
    )


def collect_features(
    sample: DataFrame, featurize: Callable[[pa.Array], pa.Array], return_type: str
) -> pa.Table:
    """Collect ``label`` and ``features`` in a deterministic pseudo-random order. Texts stay on the executors."""
    feature_udf = sliced_udf(sample.sparkSession, featurize, return_type)
    return (
        sample.orderBy(F.xxhash64("text"), "label")
        .select("label", feature_udf("text").alias("features"))
        .toArrow()
    )
