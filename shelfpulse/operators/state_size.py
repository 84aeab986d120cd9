"""Derive each streaming job's expected state size after every trigger, using only the topic data."""

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfpulse.functions import text
from shelfpulse.functions.times import (
    DAY,
    MINUTE,
    SENTIMENT_WINDOWS,
    TREND_WINDOWS,
    SlidingWindows,
    floor_time,
    period_start_micros,
)
from shelfpulse.operators.series import greatest, least, aggregate_preceding, total
from shelfpulse.operators.trends import sent_minute
from shelfpulse.storage.scratch import materialize

JOB_WINDOWS = {"trends": TREND_WINDOWS, "sentiment": SENTIMENT_WINDOWS}


def compute_state_size(reviews: DataFrame, stop_words: Collection[str]) -> DataFrame:
    """Compute the ``watermark``, ``open_pairs`` and ``open_windows`` per job and arrival minute.

    A (window, key) pair is inserted into the state by the first batch containing it, and evicted by the
    first batch whose watermark reaches the window's end. The counts are running sums of these deltas,
    which avoids joining every pair to every batch.
    """
    batch_keys = materialize(_keys_per_batch(reviews, stop_words))
    day_blocks = [period_start_micros("batch_start", DAY)]
    batches = batch_keys.groupBy("job", "batch_start").agg(
        F.max("newest").alias("newest")
    )
    batches = aggregate_preceding(
        batches,
        ["job"],
        "batch_start",
        day_blocks,
        newest_before=greatest(F.col("newest")),
    )
    watermark = F.col("newest_before") - _job_window_setting(
        lambda windows: windows.watermark
    )
    batches = materialize(
        batches.select("job", "batch_start", watermark.alias("watermark"))
    )

    deltas = _state_deltas(_state_inserts(batch_keys), batches)
    batches = materialize(
        batches.join(deltas, ["job", "batch_start"], "left").fillna(0)
    )
    preceding_sums = {
        f"earlier_{name}": total(F.col(name)) for name in ("pairs", "windows")
    }
    open_counts = (
        (F.col(f"earlier_{name}") + F.col(name)).alias(f"open_{name}")
        for name in ("pairs", "windows")
    )
    running_totals = aggregate_preceding(
        batches, ["job"], "batch_start", day_blocks, **preceding_sums
    )
    return running_totals.select("job", "batch_start", "watermark", *open_counts)


def _job_window_setting(getter: Callable[[SlidingWindows], object]) -> Column:
    """Look up a window setting for each row's ``job``."""
    return F.coalesce(
        *(
            F.when(F.col("job") == job, getter(windows))
            for job, windows in JOB_WINDOWS.items()
        )
    )


def _keys_per_batch(reviews: DataFrame, stop_words: Collection[str]) -> DataFrame:
    """Return each job's keys per batch and event-time minute. Messages with no keys yield a null ``newest``."""
    book_keys = F.when(text.is_scorable("review"), F.array("book"))
    keys_by_job = F.create_map(
        F.lit("trends"), text.words("review", stop_words), F.lit("sentiment"), book_keys
    )
    time_cols = (
        floor_time("arrived_at", MINUTE).alias("batch_start"),
        sent_minute(),
        "sent_at",
    )
    return (
        reviews.select(*time_cols, F.explode(keys_by_job).alias("job", "keys"))
        .select("*", F.posexplode_outer("keys").alias("position", "key"))
        .groupBy("job", "batch_start", "minute", "key")
        .agg(
            F.max(F.when(F.col("position").isNotNull(), F.col("sent_at"))).alias(
                "newest"
            )
        )
    )


def _state_inserts(batch_keys: DataFrame) -> DataFrame:
    """Count the ``pairs`` inserted into the state per window and batch."""
    minute_offsets = F.sequence(
        F.lit(1), _job_window_setting(lambda windows: windows.length // MINUTE)
    )
    return materialize(
        batch_keys.dropna(subset="newest")
        .select("*", F.explode(minute_offsets).alias("step"))
        .groupBy(
            "job",
            (F.col("minute") + F.col("step") * F.lit(MINUTE)).alias("window_end"),
            "key",
        )
        .agg(F.min("batch_start").alias("enters"))
        .groupBy("job", "window_end", "enters")
        .agg(F.count("*").alias("pairs"))
    )


def _state_deltas(inserts: DataFrame, batches: DataFrame) -> DataFrame:
    """Compute each batch's net change in the number of ``pairs`` and ``windows`` held in state."""
    windows = inserts.groupBy("job", "window_end").agg(
        F.min("enters").alias("enters"), F.lit(1).alias("windows")
    )
    # Scan in reverse time order to find the batch that evicts each window: the earliest with watermark >= window end.
    timeline = batches.dropna().select(
        "job", F.col("watermark").alias("window_end"), "batch_start"
    )
    timeline = timeline.unionByName(
        windows.select("job", "window_end"), allowMissingColumns=True
    )
    evictions = aggregate_preceding(
        timeline.withColumn("place", F.struct("window_end", "batch_start")),
        ["job"],
        "place",
        [period_start_micros("window_end", DAY)],
        descending=True,
        leaves=least(F.col("batch_start")),
    )
    evictions = evictions.where(F.col("batch_start").isNull()).select(
        "job", "window_end", "leaves"
    )
    return (
        inserts.unionByName(windows, allowMissingColumns=True)
        .join(evictions, ["job", "window_end"])
        .where("leaves IS NULL OR leaves > enters")
        .selectExpr("*", "stack(2, enters, 1, leaves, -1) AS (batch_start, sign)")
        .groupBy("job", "batch_start")
        .agg(
            *(
                F.sum(F.col("sign") * F.col(name)).alias(name)
                for name in ("pairs", "windows")
            )
        )
    )
