"""Approximate nearest neighbour search over word vectors, by cosine similarity.

Uses an inverted file (IVF) index (Jégou, Douze and Schmid, 2011): vectors are clustered into *cells*
around learned centroids, and each query word is compared with all members of its nearest cells. The
same approximate search runs at every data size, so neighbours in unprobed cells are missed.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from shelfpulse.operators.lookup import LookupTable
from shelfpulse.operators.ranking import top_per_group
from shelfpulse.shipping import ship_package
from shelfpulse.storage.scratch import materialize

DIMENSIONS = 256
CENTRING_STEPS = 2

_TILE_KEYS = ("cell", "visitor_block", "member_block")


@dataclass(frozen=True)
class SearchConfig:
    """IVF search settings.

    n words are clustered into c = sqrt(n) cells, and each word probes ``reach`` * sqrt(c) of them.
    ``block_words`` is the number of words on each side of a block comparison.
    """

    reach: float = 3.0
    block_words: int = 2048


def to_sparse_vector(dimension_column: str, value_column: str) -> Column:
    """Aggregate one row per dimension into a sparse ``vector``, a map of at most ``DIMENSIONS`` entries."""
    entry = F.struct(
        F.col(dimension_column).cast("int"), F.col(value_column).cast("float")
    )
    return F.map_from_entries(F.collect_list(entry)).alias("vector")


def find_nearest_words(
    vectors: DataFrame, count: int = 10, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return the ``count`` nearest neighbours per ``word``: ``place`` (rank), ``similar_word`` and ``similarity``.

    Each cell's members and queries (the ``visitor`` side) are split into blocks. A task compares one pair
    of blocks and emits only the top matches, so a skewed cell is spread over many tasks and is still
    searched exhaustively.
    """
    assigned = _assign_cells(vectors, config)
    probes = assigned.select(
        "word", "vector", F.posexplode("cells").alias("turn", "cell")
    )
    is_member = F.col("turn") == 0
    block_counts = probes.groupBy("cell").agg(
        F.ceil(F.count_if(is_member) / config.block_words).alias("member_blocks"),
        F.ceil(F.count("*") / config.block_words).alias("visitor_blocks"),
    )
    probes = LookupTable(block_counts.where("member_blocks > 0"), ["cell"]).join(
        probes, spread_by="word"
    )
    tiled = _replicate_to_tiles(probes, "visitor", "member").unionByName(
        _replicate_to_tiles(probes.where(is_member), "member", "visitor")
    )
    candidates = tiled.groupBy(*_TILE_KEYS).applyInArrow(
        lambda tile: _top_neighbours_in_tile(tile, count),
        "word string, similar_word string, similarity double",
    )
    neighbours = top_per_group(
        candidates, ["word"], count, [F.desc("similarity"), "similar_word"]
    )
    return neighbours.select("word", "place", "similar_word", "similarity")


def _assign_cells(vectors: DataFrame, config: SearchConfig) -> DataFrame:
    """Add the ``cells`` each vector probes, starting with its own. Centroids are fitted by spherical k-means.

    Only the centroids are broadcast; for four billion words they would take 64 MiB.
    """
    ship_package(vectors.sparkSession)
    observation = Observation()
    vectors = materialize(vectors.observe(observation, F.count("*").alias("words")))
    num_cells = ceil(sqrt(observation.get["words"]))
    if not num_cells:
        return vectors.withColumn("cells", F.array(F.lit(0)))
    centroids = _collect_centroids(
        vectors.orderBy(F.xxhash64("word"), "word").limit(num_cells), "word"
    )
    for _ in range(CENTRING_STEPS):
        cell_sums = (
            _with_nearest_cells(vectors, centroids, 1)
            .select(
                F.get("cells", 0).alias("cell"),
                F.explode("vector").alias("dimension", "value"),
            )
            .groupBy("cell", "dimension")
            .agg(F.sum("value").alias("value"))
        )
        centroids = _collect_centroids(
            cell_sums.groupBy("cell").agg(to_sparse_vector("dimension", "value")),
            "cell",
        )
    return materialize(
        _with_nearest_cells(vectors, centroids, ceil(config.reach * sqrt(num_cells)))
    )


def _collect_centroids(vectors: DataFrame, sort_key: str) -> np.ndarray:
    return _to_normalized_matrix(
        vectors.toArrow().sort_by(sort_key)["vector"].combine_chunks()
    )


def _with_nearest_cells(
    vectors: DataFrame, centroids: np.ndarray, count: int
) -> DataFrame:
    broadcast_centroids = vectors.sparkSession.sparkContext.broadcast(centroids)
    chunk_size = 2**23 // len(centroids)

    def append_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in pa.table(batch).to_batches(chunk_size):
                cells = _top_k_indices(
                    _to_normalized_matrix(chunk["vector"])
                    @ broadcast_centroids.value.T,
                    count,
                )
                yield chunk.append_column(
                    "cells", pa.array(cells.tolist(), pa.list_(pa.int32()))
                )

    return vectors.select("word", "vector").mapInArrow(
        append_cells, "word string, vector map<int, float>, cells array<int>"
    )


def _replicate_to_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
    """Hash each word to one block of ``side`` and replicate it for every block of ``other_side``."""
    return df.select(
        "word",
        "vector",
        "cell",
        F.lit(side == "member").alias("is_member"),
        F.pmod(F.hash("word"), f"{side}_blocks").alias(f"{side}_block"),
        F.explode(F.sequence(F.lit(0), F.col(f"{other_side}_blocks") - 1)).alias(
            f"{other_side}_block"
        ),
    )


def _top_neighbours_in_tile(tile: pa.Table, count: int) -> pa.Table:
    # Sort so that tie-breaking does not depend on input row order.
    tile = tile.sort_by("word")
    unit_vectors = _to_normalized_matrix(tile["vector"].combine_chunks())
    is_member = tile["is_member"].to_numpy()
    queries = np.flatnonzero(~is_member)
    members = np.flatnonzero(is_member)
    similarity = unit_vectors[queries] @ unit_vectors[members].T
    # Take one extra candidate, since a word can match itself.
    top_indices = _top_k_indices(similarity, count + 1)
    candidates = pa.table(
        {
            "word": tile["word"].take(np.repeat(queries, top_indices.shape[1])),
            "similar_word": tile["word"].take(members[top_indices].ravel()),
            "similarity": np.take_along_axis(similarity, top_indices, axis=1)
            .clip(-1, 1)
            .astype(np.float64)
            .ravel(),
        }
    )
    return candidates.filter(
        pc.not_equal(candidates["word"], candidates["similar_word"])
    )


def _to_normalized_matrix(vectors: pa.MapArray) -> np.ndarray:
    """Convert sparse vectors to a dense matrix with L2-normalized rows."""
    offsets = vectors.offsets.to_numpy()
    entries = slice(offsets[0], offsets[-1])
    matrix = np.zeros((len(vectors), DIMENSIONS), np.float32)
    row_indices = np.repeat(np.arange(len(vectors)), np.diff(offsets))
    matrix[row_indices, vectors.keys.to_numpy()[entries]] = vectors.items.to_numpy()[
        entries
    ]
    return matrix / np.maximum(
        np.linalg.norm(matrix, axis=1, keepdims=True), np.finfo(np.float32).tiny
    )


def _top_k_indices(scores: np.ndarray, count: int) -> np.ndarray:
    """Return the column indices of the top ``count`` scores in each row, highest score first."""
    if scores.shape[1] <= count:
        return np.argsort(-scores, axis=1)
    columns = np.argpartition(scores, -count, axis=1)[:, -count:]
    return np.take_along_axis(
        columns,
        np.argsort(-np.take_along_axis(scores, columns, axis=1), axis=1),
        axis=1,
    )
