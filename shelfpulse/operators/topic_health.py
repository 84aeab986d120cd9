"""Data loss, partition load and lateness metrics derived from a topic's offsets and timestamps."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfpulse.functions.times import (
    DAY,
    MICROSECOND,
    MINUTE,
    SECOND,
    SENTIMENT_WINDOWS,
    TREND_WINDOWS,
    epoch_micros,
    floor_time,
    period_start_micros,
)
from shelfpulse.operators.lookup import LookupTable
from shelfpulse.operators.ranking import add_row_numbers
from shelfpulse.operators.series import greatest, aggregate_preceding, total
from shelfpulse.storage.scratch import materialize

# Offsets are checked in runs of 64 to fit a bigint bitmap. Window functions process rows in blocks of 2**18.
RUN_BITS = 6
BLOCK_BITS = 18
CANDIDATE_DELAY_MINUTES = (0, 1, 3, 5, 10, 30, 60)


def lost_offset_ranges(messages: DataFrame) -> DataFrame:
    """Find offset gaps in each partition, with the arrival times before and after each gap.

    Runs with no gaps are collapsed to one row before the shuffle. Only messages in the remaining
    runs are compared individually.
    """
    offsets = messages.select("partition_no", "log_offset", "arrived_at").withColumn(
        "run", F.shiftright("log_offset", RUN_BITS)
    )
    first = F.struct(
        F.min("log_offset").alias("log_offset"),
        F.min_by("arrived_at", "log_offset").alias("arrived_at"),
    )
    last = F.struct(
        F.max("log_offset").alias("log_offset"),
        F.max_by("arrived_at", "log_offset").alias("arrived_at"),
    )
    # Count distinct offsets with a bitmap so that a duplicate in the archive cannot mask a missing offset.
    distinct_count = F.expr(
        f"bit_count(bit_or(shiftleft(1L, int(pmod(log_offset, {2**RUN_BITS})))))"
    )
    has_gap = last.log_offset - first.log_offset >= distinct_count
    runs = materialize(
        offsets.groupBy("partition_no", "run").agg(
            first.alias("first"), last.alias("last"), has_gap.alias("has_hole")
        )
    )
    offset_struct = F.struct("log_offset", "arrived_at")
    contiguous_ranges = (
        LookupTable(
            runs.where("has_hole").select("partition_no", "run"),
            ["partition_no", "run"],
        )
        .join(offsets, spread_by="log_offset")
        .select(
            "partition_no", offset_struct.alias("first"), offset_struct.alias("last")
        )
        .unionByName(runs.where("NOT has_hole").select("partition_no", "first", "last"))
    )
    blocks = [F.shiftright("first.log_offset", BLOCK_BITS)]
    with_prev = aggregate_preceding(
        contiguous_ranges,
        ["partition_no"],
        "first",
        blocks,
        lower=greatest(F.col("last")),
    )
    return with_prev.select(
        "partition_no",
        (F.col("lower.log_offset") + 1).alias("first_missing"),
        (F.col("first.log_offset") - 1).alias("last_missing"),
        (F.col("first.log_offset") - F.col("lower.log_offset") - 1).alias("missing"),
        F.col("lower.arrived_at").alias("arrived_before"),
        F.col("first.arrived_at").alias("arrived_after"),
    ).where(F.col("missing") > 0)


def partition_load(messages: DataFrame) -> DataFrame:
    """Count messages and bytes per arrival minute and partition, with each partition's ``share`` of messages."""
    load = messages.groupBy(
        floor_time("arrived_at", MINUTE).alias("minute_start"), "partition_no"
    ).agg(
        F.count("*").alias("messages"),
        F.sum(F.zeroifnull(F.octet_length("payload"))).alias("payload_bytes"),
        F.max("log_offset").alias("last_offset"),
    )
    minute_total = F.sum("messages").over(Window.partitionBy("minute_start"))
    return load.withColumn("share", F.col("messages") / minute_total)


def trigger_log(messages: DataFrame) -> DataFrame:
    """Report input rows and each job's watermark and late message count per one-minute trigger."""
    timestamps = messages.select(
        floor_time("arrived_at", MINUTE).alias("batch_start"), "sent_at", "message_id"
    )
    batches = aggregate_preceding(
        timestamps.groupBy("batch_start").agg(
            F.count("*").alias("input_rows"), F.max("sent_at").alias("newest")
        ),
        keys=[],
        order="batch_start",
        blocks=[period_start_micros("batch_start", DAY)],
        batch_no=total(F.lit(1)),
        rows_before=total(F.col("input_rows")),
        newest_before=greatest(F.col("newest")),
    ).select(
        "batch_start",
        "batch_no",
        "input_rows",
        (F.col("rows_before") + F.col("input_rows")).alias("total_rows"),
        (F.col("newest_before") - F.lit(TREND_WINDOWS.watermark)).alias(
            "trend_watermark"
        ),
        (F.col("newest_before") - F.lit(SENTIMENT_WINDOWS.watermark)).alias(
            "sentiment_watermark"
        ),
    )
    watermarks = LookupTable(batches, ["batch_start"])
    late_counts = (
        watermarks.join(timestamps, spread_by="message_id")
        .groupBy("batch_start")
        .agg(
            F.count_if(F.col("sent_at") < F.col("trend_watermark")).alias(
                "behind_trend"
            ),
            F.count_if(F.col("sent_at") < F.col("sentiment_watermark")).alias(
                "behind_sentiment"
            ),
        )
    )
    return watermarks.table.join(late_counts, "batch_start")


def count_late_by_delay(
    messages: DataFrame, delay_minutes: Sequence[int] = CANDIDATE_DELAY_MINUTES
) -> DataFrame:
    """Count messages that lag the maximum event time of earlier arrivals by more than each candidate delay."""
    arrivals = messages.groupBy("arrived_at", "sent_at").agg(
        F.count("*").alias("messages")
    )
    # Break arrival-time ties by event time so that simultaneous arrivals never make one another late.
    # Define blocks by row number instead of time, since any number of messages can arrive at once.
    arrivals = aggregate_preceding(
        add_row_numbers(arrivals, ["arrived_at", "sent_at"], "turn"),
        keys=[],
        order="turn",
        blocks=[F.shiftright("turn", BLOCK_BITS)],
        newest_before=greatest(F.col("sent_at")),
    )
    lateness = F.col("newest_before") - F.col("sent_at")
    delay_stats = []
    for minutes in delay_minutes:
        late_count = F.zeroifnull(
            F.sum(F.when(lateness > F.lit(minutes * MINUTE), F.col("messages")))
        )
        late_share = F.zeroifnull(F.try_divide(late_count, F.sum("messages")))
        delay_stats.append(F.struct(F.lit(minutes), late_count, late_share))
    return arrivals.agg(F.array(*delay_stats).alias("losses")).select(
        F.inline("losses").alias("delay_minutes", "late_messages", "late_share")
    )


def lossless_watermark_delay(messages: DataFrame) -> timedelta:
    """Return a watermark delay that drops no ``messages`` when they are read in arrival order.

    A message's lateness relative to earlier arrivals is bounded by the difference between the maximum
    and minimum producer-to-broker latency.
    """
    latency = epoch_micros("arrived_at") - epoch_micros("sent_at")
    latency_range = messages.agg(F.max(latency) - F.min(latency)).first()[0]
    return (latency_range or 0) * MICROSECOND + SECOND
