"""Byte-level BPE: encode text to token ids with character offsets, and decode ids to bytes and text."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfpulse.llm.batches import (
    Ragged,
    lengths_to_offsets,
    sliced_udf,
    make_struct_array,
    sanitize_text,
    expand_struct,
)
from shelfpulse.llm.tokenizer import (
    TOKENIZING_SLICE_SIZE,
    Encoder,
    read_definition,
    token_bytes,
)

_ENCODED_SCHEMA = "token_ids array<int>, token_starts array<int>, token_ends array<int>"


def encode(
    docs: DataFrame, tokenizer_path: str, text_column: str = "text"
) -> DataFrame:
    """Tokenize each text, adding ``token_ids``, ``token_starts`` and ``token_ends`` columns to ``docs``.

    ``tokenizer_path`` is a ``.json`` tokenizer or a ``.tiktoken`` ranks file. Offsets are zero-based,
    end-exclusive code point indices. If a character is split across tokens, each of them spans it.

    Null or empty text yields empty arrays, and text is never truncated. Rows are encoded independently,
    without a shuffle: duplicates are preserved and empty input yields empty output. Other columns pass
    through unless they share a name with one of the three output columns.
    """
    encode_func = partial(_encode_slice, Encoder(tokenizer_path))
    encode_udf = sliced_udf(
        docs.sparkSession, encode_func, _ENCODED_SCHEMA, TOKENIZING_SLICE_SIZE
    )
    return expand_struct(docs, encode_udf(sanitize_text(text_column)))


def decode(
    df: DataFrame, tokenizer_path: str, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode arrays of token ids, adding ``decoded_bytes`` and ``decoded_text`` columns to ``df``.

    Bytes are concatenated before UTF-8 decoding, so characters split across tokens are restored.
    If the ids begin or end mid-character, the bytes are exact and the text has U+FFFD at that position.
    A null or unknown id decodes to U+FFFD, and a null or empty array to an empty value. Rows
    and other columns pass through as in :func:`encode`.
    """
    decode_func = partial(_decode_slice, token_bytes(read_definition(tokenizer_path)))
    decode_udf = sliced_udf(df.sparkSession, decode_func, "binary")
    df = df.withColumn("decoded_bytes", decode_udf(F.col(ids_column)))
    return df.withColumn("decoded_text", sanitize_text("decoded_bytes"))


def round_trip(
    docs: DataFrame, tokenizer_path: str, text_column: str = "text"
) -> DataFrame:
    """Add the :func:`encode` columns plus ``decoded_bytes``, to verify that tokenization is lossless.

    This uses one Python worker per task, whereas chaining :func:`encode` and :func:`decode` uses two.
    """
    func = partial(_round_trip_slice, Encoder(tokenizer_path))
    udf = sliced_udf(
        docs.sparkSession,
        func,
        f"{_ENCODED_SCHEMA}, decoded_bytes binary",
        TOKENIZING_SLICE_SIZE,
    )
    return expand_struct(docs, udf(sanitize_text(text_column)))


def _round_trip_slice(encoder: Encoder, texts: pa.Array) -> pa.Array:
    encoded = _encode_slice(encoder, texts)
    decoded = _decode_slice(encoder.token_bytes, encoded.field("token_ids"))
    return make_struct_array(
        **{name: encoded.field(name) for name in encoded.type.names},
        decoded_bytes=decoded,
    )


def _encode_slice(encoder: Encoder, texts: pa.Array) -> pa.Array:
    ids = encoder.ids(texts)
    data, text_offsets = Ragged.from_bytes(texts)
    # Number of characters that start before each byte offset, including the end offset.
    char_offsets = np.zeros(len(data) + 1, np.int32)
    np.cumsum(data & 0xC0 != 0x80, out=char_offsets[1:])
    token_offsets = lengths_to_offsets(encoder.token_lengths[ids.values])
    text_char_starts = np.repeat(char_offsets[text_offsets[:-1]], ids.lengths)
    return make_struct_array(
        token_ids=ids.to_lists(),
        token_starts=Ragged(
            char_offsets[1:][token_offsets[:-1]] - 1 - text_char_starts, ids.offsets
        ).to_lists(),
        token_ends=Ragged(
            char_offsets[token_offsets[1:]] - text_char_starts, ids.offsets
        ).to_lists(),
    )


def _decode_slice(table: pa.Array, lists: pa.Array) -> pa.Array:
    unknown_id = len(table) - 1
    ids = lists.flatten().cast(pa.int64()).fill_null(unknown_id).to_numpy()
    data, token_offsets = Ragged.from_bytes(
        table.take(np.where((ids < 0) | (ids > unknown_id), unknown_id, ids))
    )
    return Ragged(
        data,
        token_offsets[
            lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy())
        ],
    ).to_binary()
