"""Export the open-window state of a stopped trend or sentiment job using only its checkpoint."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfpulse.functions.times import timestamp_to_ntz
from shelfpulse.storage.files import Location
from shelfpulse.storage.parquet import create_local_df

OPEN_WINDOWS_SCHEMA = """
    job string, window_start timestamp_ntz, window_end timestamp_ntz, name string, total bigint, avg_sentiment double
"""
# Maps each state key column to its job name and aggregation buffer fields, in buffer order.
_JOBS_BY_STATE_KEY = {
    "word": ("trends", "total: bigint"),
    "book": ("sentiment", "total: bigint, score_sum: double, scores: bigint"),
}


def export_state(spark: SparkSession, checkpoint_path: str, output_path: str) -> None:
    """Write :func:`open_windows` to a new table. The checkpoint is not modified, so the job can resume."""
    open_windows(spark, checkpoint_path).write.parquet(output_path)


def open_windows(spark: SparkSession, checkpoint_path: str) -> DataFrame:
    """Return the state per word or book for windows ending after the last committed batch's watermark.

    Windows that are closed but not yet evicted are excluded. The result is empty if no batch has committed.
    """
    commits_dir = Location(spark, checkpoint_path) / "commits"
    batch_ids = [
        int(entry.name) for entry in commits_dir.children() if entry.name.isdigit()
    ]
    if not batch_ids:
        return create_local_df(spark, [], OPEN_WINDOWS_SCHEMA)
    watermark_ms = json.loads(
        (commits_dir / str(max(batch_ids))).read().splitlines()[-1]
    )["nextBatchWatermarkMs"]
    state_df = spark.read.load(
        checkpoint_path, format="statestore", batchId=max(batch_ids)
    )
    *leading_keys, state_key = state_df.schema["key"].dataType.names
    if leading_keys != ["window"] or state_key not in _JOBS_BY_STATE_KEY:
        raise ValueError(
            f"{checkpoint_path} belongs to neither the trend job nor the sentiment job"
        )
    job_name, buffer_schema = _JOBS_BY_STATE_KEY[state_key]
    buffer = F.col("value").cast(f"struct<{buffer_schema}>")
    avg_sentiment = (
        buffer.score_sum / buffer.scores
        if "score_sum" in buffer_schema
        else F.lit(None).cast("double")
    )
    return state_df.where(
        F.col("key.window.end") > F.timestamp_millis(F.lit(watermark_ms))
    ).select(
        F.lit(job_name).alias("job"),
        *(
            timestamp_to_ntz(f"key.window.{bound}").alias(f"window_{bound}")
            for bound in ("start", "end")
        ),
        F.col("key")[state_key].alias("name"),
        buffer.total.alias("total"),
        avg_sentiment.alias("avg_sentiment"),
    )
