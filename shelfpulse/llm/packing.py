"""Pack documents into fixed-length training sequences, splitting only those that exceed the sequence length.

    pieces = split_into_pieces(docs, tokenizer_path, end_id=0)
    sequences = assemble_sequences(pack_pieces(pieces))

Token ids are stored in a binary column as little-endian uint32 values, the format data loaders expect.
"""

from collections import defaultdict
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfpulse.llm.batches import Ragged, sliced_udf, unique_column_name, sanitize_text
from shelfpulse.llm.bin_completion import complete_bins
from shelfpulse.llm.dealing import assign_blocks
from shelfpulse.llm.tokenizer import TOKENIZING_SLICE_SIZE, Encoder
from shelfpulse.session import get_shuffle_partitions
from shelfpulse.shipping import ship_package

SEQUENCE_LENGTH = 2048
PIECES_PER_SHARD = 16_384
STEPS_PER_PIECE = 6
MIN_STEPS = 20_000
BYTES_PER_ID = 4


def split_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = SEQUENCE_LENGTH,
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each full text, append ``end_id`` and split into ``doc_id, piece, start, length, token_ids`` rows.

    A document of up to ``capacity`` tokens is one piece. Longer documents are split into pieces of
    ``capacity`` tokens, of which the first may be shorter; ``start`` is the piece's token offset. A null or
    empty text yields only ``end_id``. Every row produces its own pieces, including duplicates and rows with
    a null id. Other columns are ignored, and empty input gives empty output.
    """
    encode = partial(_encode_with_eos, Encoder(tokenizer_path), end_id)
    encode_udf = sliced_udf(docs.sparkSession, encode, "binary", TOKENIZING_SLICE_SIZE)
    num_tokens = F.octet_length("ids") / BYTES_PER_ID
    first_end = ((num_tokens - 1) % capacity + 1).cast("long")
    ends = F.posexplode(
        F.sequence(first_end, num_tokens.cast("long"), F.lit(capacity))
    ).alias("piece", "end")
    start = F.greatest(F.col("end") - capacity, F.lit(0))
    length = F.col("end") - start
    token_ids = F.substring(
        "ids",
        (start * BYTES_PER_ID + 1).cast("int"),
        (length * BYTES_PER_ID).cast("int"),
    )
    return (
        docs.select("doc_id", encode_udf(sanitize_text(text_column)).alias("ids"))
        .select("*", ends)
        .select(
            "doc_id",
            "piece",
            start.alias("start"),
            length.alias("length"),
            token_ids.alias("token_ids"),
        )
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    shard_size: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence, contiguous from 0.

    Pieces are hash-partitioned by ``doc_id`` and ``piece`` into shards of about ``shard_size`` to avoid skew
    by source or length. Each shard is then packed by bin completion to minimize the number of sequences.
    Pieces of equal ``length`` are assigned in id order, so the result is deterministic.

    Duplicate rows are all packed, and a hot id, including null, is spread across all shards. Pieces whose
    length is null or outside 1 to ``capacity`` get nulls in both columns. Empty input gives empty output,
    and other columns pass through unless they share a name with an output column.
    """
    ship_package(pieces.sparkSession)
    pieces = pieces.drop("sequence_id", "offset")
    shard_column = unique_column_name(pieces, "shard")
    sharded = assign_blocks(
        pieces, ["doc_id", "piece"], F.lit(1), shard_size, shard_column
    ).rows
    schema = StructType(
        [
            *sharded.drop(shard_column).schema,
            *StructType.fromDDL("sequence_id long, offset long"),
        ]
    )
    return (
        sharded.repartition(get_shuffle_partitions(pieces.sparkSession), shard_column)
        .groupBy(shard_column)
        .applyInArrow(
            lambda key, table: _pack_shard(
                key[0].as_py(), table.drop_columns(shard_column), capacity
            ),
            schema,
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``length``, ``token_ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    parts = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    ).alias("parts")
    sequences = (
        packed.dropna(subset="sequence_id")
        .groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), parts)
    )
    return sequences.select(
        "sequence_id",
        "length",
        F.aggregate(
            "parts.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("token_ids"),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    )


def _encode_with_eos(encoder: Encoder, end_id: int, texts: pa.Array) -> pa.Array:
    ids, offsets = encoder.ids(texts)
    return Ragged(
        np.insert(ids.astype("<u4"), offsets[1:], end_id),
        offsets + np.arange(len(offsets)),
    ).to_binary()


def _pack_shard(shard_id: int, pieces: pa.Table, capacity: int) -> pa.Table:
    pieces = pieces.sort_by([("doc_id", "descending"), ("piece", "descending")])
    rows_by_length = defaultdict(list)
    for row, length in enumerate(pieces["length"].fill_null(0).to_pylist()):
        if 1 <= length <= capacity:
            rows_by_length[length].append(row)
    lengths = [length for length, rows in rows_by_length.items() for _ in rows]
    sequence_ids = [None] * len(pieces)
    offsets = [None] * len(pieces)
    for bin_index, piece_lengths in enumerate(
        complete_bins(lengths, capacity, MIN_STEPS + STEPS_PER_PIECE * len(lengths))
    ):
        offset = 0
        for length in piece_lengths:
            row = rows_by_length[length].pop()
            sequence_ids[row], offsets[row] = shard_id << 32 | bin_index, offset
            offset += length
    pieces = pieces.append_column("sequence_id", pa.array(sequence_ids, pa.int64()))
    return pieces.append_column("offset", pa.array(offsets, pa.int64()))
