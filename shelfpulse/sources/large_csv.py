"""Reassemble multiline records in large CSV files, where quoted fields contain line breaks.

Spark splits a large file at line boundaries, so a task cannot know whether its first line starts
inside a quoted field. Each task therefore parses its split speculatively for both initial quote states
and records the *edges*: lines that change the state from closed to open, or the reverse. The per-split
edge counts then determine each split's actual initial state (as in Ge et al., 2019). Only lines that
belong to multiline records are shuffled.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfpulse.functions import csv_text
from shelfpulse.functions.positions import row_index_in_partition
from shelfpulse.operators.lookup import LookupTable
from shelfpulse.storage.scratch import materialize

_QUOTE_STATE_SCHEMA = """
    url string, split bigint, line bigint, text string,
    is_edge_if_closed boolean, edges_if_closed bigint, is_edge_if_open boolean, edges_if_open bigint
"""


def assemble_records(lines: DataFrame) -> DataFrame:
    """Combine scanned lines into one row per record, with its ``text``, file ``url`` and ``start`` position."""
    # Materialize because a second scan might split the files differently.
    quote_states = materialize(_track_quote_states(lines))
    lines = LookupTable(_resolve_split_states(quote_states), ["url", "split"]).join(
        quote_states, spread_by="line"
    )
    edges = F.col("edges_before") + _select_by_quote_state("edges")
    record_no = F.shiftright(edges - 1, 1)
    # A quote that is never closed is treated as a literal character and does not merge lines.
    is_multiline = (_select_by_quote_state("is_edge") | (edges % 2 == 1)) & (
        record_no < F.col("spanning_records")
    )
    lines = lines.select(
        "url",
        F.struct("split", "line").alias("start"),
        "text",
        F.when(is_multiline, record_no).alias("record_no"),
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("start", "text")))
    multiline_records = materialize(
        lines.where("record_no IS NOT NULL")
        .groupBy("url", "record_no")
        .agg(
            F.min("start").alias("start"),
            F.array_join(sorted_lines["text"], "\n").alias("text"),
        )
    )
    single_line_records = lines.where(
        F.col("record_no").isNull() & ~F.col("text").isin("", "\r")
    )
    return multiline_records.unionByName(single_line_records).drop("record_no")


def _select_by_quote_state(prefix: str) -> Column:
    return F.expr(f"if(starts_open, {prefix}_if_open, {prefix}_if_closed)")


def _track_quote_states(lines: DataFrame) -> DataFrame:
    """Flag edge lines and compute a running edge count per split, for both initial quote states."""

    def find_edges(
        starts_open: bool, opens: np.ndarray, stays_open: np.ndarray
    ) -> np.ndarray:
        # A line preserves the quote state, toggles it, or resets it regardless of the previous state.
        toggle_parity = np.logical_xor.accumulate(opens & ~stays_open)
        last_reset = np.maximum.accumulate(
            np.where(opens == stays_open, np.arange(len(opens)), -1)
        )
        ends_open = (
            np.where(last_reset >= 0, (opens ^ toggle_parity)[last_reset], starts_open)
            ^ toggle_parity
        )
        return np.diff(ends_open, prepend=starts_open)

    def add_edge_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edge_counts: dict[tuple, int] = {}
        for batch in batches:
            splits = pa.table(batch).group_by(["url", "split"], use_threads=False)
            for split in splits.aggregate(
                [("line", "min"), ("line", "count")]
            ).to_pylist():
                chunk = batch.slice(
                    split["line_min"] - batch["line"][0].as_py(), split["line_count"]
                )
                quote_flags = [
                    chunk[name].to_numpy(zero_copy_only=False)
                    for name in ("opens", "stays_open")
                ]
                for is_open, initial_state in enumerate(("closed", "open")):
                    key = (split["url"], split["split"], initial_state)
                    prior_edges = edge_counts.get(key, 0)
                    is_edge = find_edges(prior_edges % 2 != is_open, *quote_flags)
                    edge_counts[key] = prior_edges + int(is_edge.sum())
                    chunk = chunk.append_column(
                        f"is_edge_if_{initial_state}", pa.array(is_edge)
                    )
                    chunk = chunk.append_column(
                        f"edges_if_{initial_state}",
                        pa.array(prior_edges + is_edge.cumsum()),
                    )
                yield chunk.drop_columns(["opens", "stays_open"])

    line = F.col("value")
    return lines.select(
        F.col("_metadata.file_path").alias("url"),
        F.col("_metadata.file_block_start").alias("split"),
        row_index_in_partition().alias("line"),
        line.alias("text"),
        csv_text.has_unclosed_quote(line).alias("opens"),
        csv_text.has_unclosed_quote(F.concat(F.lit('"'), line)).alias("stays_open"),
    ).mapInArrow(add_edge_columns, _QUOTE_STATE_SCHEMA)


def _resolve_split_states(quote_states: DataFrame) -> DataFrame:
    """Compute each split's ``starts_open`` and ``edges_before``, and its file's ``spanning_records`` count."""
    splits = quote_states.groupBy("url", "split").agg(
        *(F.max(name).alias(name) for name in ("edges_if_closed", "edges_if_open"))
    )
    # There is one row per split. Like a line, a split preserves, toggles or resets the quote state.
    file_window = Window.partitionBy("url")
    preceding = file_window.orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    opens = F.expr("edges_if_closed % 2")
    stays_open = F.expr("1 - edges_if_open % 2")
    reset_state = F.last(
        F.when(opens == stays_open, opens + F.col("flips")), ignorenulls=True
    ).over(preceding)
    return (
        splits.withColumn("flips", F.count_if(opens > stays_open).over(preceding))
        .withColumn(
            "starts_open", (F.zeroifnull(reset_state) + F.col("flips")) % 2 == 1
        )
        .select(
            "url",
            "split",
            "starts_open",
            F.zeroifnull(F.sum(_select_by_quote_state("edges")).over(preceding)).alias(
                "edges_before"
            ),
            F.shiftright(
                F.sum(_select_by_quote_state("edges")).over(file_window), 1
            ).alias("spanning_records"),
        )
    )
