"""Exact top-k search over integer vectors, pruned using multi-resolution segment statistics.

For two segments of n components, the squared distance is at least n times the sum of the squared
differences of their means and standard deviations (Hwang et al., 2012). This lower bound is cheap over a
few long segments and tight over many short ones. Each pair is pruned at the coarsest level that rules
it out, and only the remaining candidates are scored exactly.

Queries and vectors are partitioned into bounded-size blocks, and each pair of a query block and a vector
block (a tile) is searched within a task. No vectors are broadcast, so either side can be arbitrarily
large. Rows with a heavily skewed id are spread across all blocks.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from shelfpulse.llm.batches import Ragged
from shelfpulse.llm.dealing import BlockAssignment, assign_blocks
from shelfpulse.operators.ranking import top_per_group
from shelfpulse.session import get_shuffle_partitions
from shelfpulse.shipping import ship_package

Metric = Literal["inner_product", "euclidean"]

COMPONENTS_PER_BLOCK = 2**19
# Growth factor of the segment count between levels, and also the segment length at the finest level.
REFINEMENT = 4
QUERY_BATCH_SIZE = 512
MAX_STRIP_SIZE = 2048
_ROUNDING_TOLERANCE = 1e-9
_INT64_INFO = np.iinfo(np.int64)


def quantize(vector: Column | str, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``, clamped to the long range. Non-finite values become null."""
    return F.transform(
        vector,
        lambda x: F.when(F.abs(x) < float("inf"), F.floor(x.cast("double") * scale)),
    )


def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    metric: Metric = "inner_product",
    skip_own_id: bool = True,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    components_per_block: int = COMPONENTS_PER_BLOCK,
) -> DataFrame:
    """Return up to ``k`` highest-scoring vectors per query as ``query_id, rank, vec_id, score``.

    The score is the inner product or the negative squared distance, clamped to the long range. Ties go
    to the smaller id. Rows with a null id, vector or component are dropped. Shorter vectors are
    zero-padded, so an empty vector is treated as the origin. Duplicate rows count once, and an id with
    several vectors keeps its best score. Other columns are ignored. If either input is empty, so is the result.
    """
    if k < 1 or metric not in ("inner_product", "euclidean"):
        raise ValueError(
            "k must be at least 1, and the metric inner_product or euclidean"
        )
    ship_package(vectors.sparkSession)
    query_assignment = _assign_vector_blocks(
        queries, id_column, vector_column, components_per_block
    )
    vector_assignment = _assign_vector_blocks(
        vectors, id_column, vector_column, components_per_block
    )

    def group_by_tile(
        df: DataFrame, block_column: str, other_block_column: str, n_other_blocks: int
    ) -> GroupedData:
        other_block_ids = F.explode(
            F.sequence(F.lit(0), F.lit(n_other_blocks - 1))
        ).alias(other_block_column)
        replicated = df.select(
            "id", "vector", F.col("block").alias(block_column), other_block_ids
        )
        tile_keys = ("query_block", "vector_block")
        return replicated.repartition(
            get_shuffle_partitions(df.sparkSession), *tile_keys
        ).groupBy(*tile_keys)

    search = TileSearch(k, metric, skip_own_id)
    candidates = (
        group_by_tile(
            query_assignment.rows,
            "query_block",
            "vector_block",
            vector_assignment.blocks,
        )
        .cogroup(
            group_by_tile(
                vector_assignment.rows,
                "vector_block",
                "query_block",
                query_assignment.blocks,
            )
        )
        .applyInArrow(
            lambda left, right: search.run(left, right),
            "query_id long, vec_id long, score long",
        )
    )
    if query_assignment.splits_keys or vector_assignment.splits_keys:
        candidates = candidates.groupBy("query_id", "vec_id").agg(
            F.max("score").alias("score")
        )
    top_matches = top_per_group(
        candidates, ["query_id"], k, [F.desc("score"), "vec_id"]
    )
    return top_matches.select(
        "query_id", F.col("place").alias("rank"), "vec_id", "score"
    )


def _assign_vector_blocks(
    df: DataFrame, id_column: str, vector_column: str, capacity: int
) -> BlockAssignment:
    """Drop rows containing nulls and assign the rest to blocks, with columns ``id, vector, block``."""
    if df.schema[vector_column].dataType.elementType.typeName() not in (
        "byte",
        "short",
        "integer",
        "long",
    ):
        raise TypeError(f"{vector_column} must hold whole numbers; see quantize()")
    df = df.select(
        F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector")
    )
    valid_vectors = df.dropna().where(~F.exists("vector", F.isnull))
    return assign_blocks(
        valid_vectors, ["id"], F.array_size("vector") + 1, capacity, "block"
    )


class Block:
    """Vectors sorted by id, with precomputed segment statistics from the coarsest level to the finest."""

    def __init__(self, ids: np.ndarray, components: np.ndarray):
        self.ids, self.components = ids, components
        self.values = components.astype(np.float64)
        self.squares = np.einsum("ij,ij->i", self.values, self.values)
        self.levels = []
        segment_length = components.shape[1]
        while segment_length > 1:
            self.levels.append(self._statistics(segment_length))
            segment_length = (
                max(segment_length // REFINEMENT, REFINEMENT)
                if segment_length > REFINEMENT
                else 1
            )

    def _statistics(self, segment_length: int) -> np.ndarray:
        """Return segment means and standard deviations, scaled to give a lower bound on vector distances."""
        starts = np.arange(0, self.values.shape[1], segment_length)
        sizes = np.diff(starts, append=self.values.shape[1])
        means = np.add.reduceat(self.values, starts, axis=1) / sizes
        sum_squared_deviations = np.add.reduceat(
            (self.values - np.repeat(means, sizes, axis=1)) ** 2, starts, axis=1
        )
        return np.hstack([means * np.sqrt(sizes), np.sqrt(sum_squared_deviations)])


@dataclass(frozen=True)
class TileSearch:
    """Top-k search of one query block against one vector block."""

    k: int
    metric: Metric
    skip_own_id: bool

    def run(self, queries: pa.Table, vectors: pa.Table) -> pa.Table:
        (query_ids, query_rows), (ids, rows) = _to_padded_matrices(queries, vectors)
        strips = [
            Block(ids[start:end], rows[start:end])
            for start, end in self._strips(len(ids))
        ]
        results = [np.empty((3, 0), np.int64)]
        for start in range(0, len(query_ids), QUERY_BATCH_SIZE):
            query_batch = Block(
                query_ids[start : start + QUERY_BATCH_SIZE],
                query_rows[start : start + QUERY_BATCH_SIZE],
            )
            results.append(self._search(query_batch, strips))
        return pa.table(
            list(self._leaders(np.hstack(results))[0]), ["query_id", "vec_id", "score"]
        )

    def survivors(
        self, queries: Block, strip: Block, min_scores: np.ndarray
    ) -> np.ndarray:
        """Return flat indices of the query-vector pairs whose bounds can reach ``min_scores`` at every level."""
        squared_norm_sums = queries.squares[:, None] + strip.squares
        # Convert the score threshold to a maximum squared distance for each pair.
        max_squared_distance = (
            squared_norm_sums - 2 * min_scores[:, None]
            if self.metric == "inner_product"
            else -min_scores[:, None]
        )
        # The statistics preserve vector norms, so the bound is |q|^2 + |v|^2 - 2 * dot(stats(q), stats(v)).
        min_product = (
            (squared_norm_sums * (1 - _ROUNDING_TOLERANCE) - max_squared_distance) / 2
        ).ravel()
        pairs = np.flatnonzero(
            (queries.ids[:, None] != strip.ids) | (not self.skip_own_id)
        )
        for query_stats, vector_stats in zip(queries.levels, strip.levels, strict=True):
            pairs = pairs[
                _pair_inner_products(query_stats, vector_stats, pairs)
                >= min_product[pairs]
            ]
        return pairs

    def _strips(self, count: int) -> Iterator[tuple[int, int]]:
        """Yield ranges of doubling size, so the short early ones set a pruning threshold for each query."""
        start = 0
        while start < count:
            end = start + min(max(start, 2 * self.k), MAX_STRIP_SIZE)
            yield start, end
            start = end

    def _search(self, queries: Block, strips: list[Block]) -> np.ndarray:
        top_matches = np.empty((3, 0), np.int64)
        min_scores = np.full(len(queries.ids), -np.inf)
        for strip in strips:
            pairs = self.survivors(queries, strip, min_scores)
            rows, columns = np.divmod(pairs, len(strip.ids))
            scores = self._exact_scores(queries, strip, pairs)
            candidates = np.stack([rows, strip.ids[columns], scores])[
                :, scores >= min_scores[rows]
            ]
            top_matches, ranks = self._leaders(np.hstack([top_matches, candidates]))
            min_scores[top_matches[0, ranks == self.k - 1]] = top_matches[
                2, ranks == self.k - 1
            ]
        top_matches[0] = queries.ids[top_matches[0]]
        return top_matches

    def _exact_scores(
        self, queries: Block, strip: Block, pairs: np.ndarray
    ) -> np.ndarray:
        """Doubles hold whole numbers up to 2^53 exactly. Pairs that might go beyond use Python's integers."""
        rows, columns = np.divmod(pairs, len(strip.ids))
        squared_norm_sums = queries.squares[rows] + strip.squares[columns]
        products = _pair_inner_products(queries.values, strip.values, pairs)
        may_lose_precision = squared_norm_sums >= 2.0**51
        scores = np.where(
            may_lose_precision,
            0,
            (
                products
                if self.metric == "inner_product"
                else 2 * products - squared_norm_sums
            ),
        )
        scores = scores.astype(np.int64)
        for pair in np.flatnonzero(may_lose_precision):
            query = queries.components[rows[pair]].astype(object)
            vector = strip.components[columns[pair]].astype(object)
            score = (
                query @ vector
                if self.metric == "inner_product"
                else -((query - vector) ** 2).sum()
            )
            scores[pair] = min(max(score, _INT64_INFO.min), _INT64_INFO.max)
        return scores

    def _leaders(self, candidates: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Deduplicate (query, id, score) columns by query and id; return each query's top ``k`` and 0-based ranks."""
        candidates = candidates[
            :, np.lexsort((~candidates[2], candidates[1], candidates[0]))
        ]
        is_first = np.ones(candidates.shape[1], bool)
        is_first[1:] = (candidates[:2, 1:] != candidates[:2, :-1]).any(axis=0)
        candidates = candidates[:, is_first]
        candidates = candidates[:, np.lexsort((~candidates[2], candidates[0]))]
        ranks = np.arange(candidates.shape[1]) - np.searchsorted(
            candidates[0], candidates[0]
        )
        return candidates[:, ranks < self.k], ranks[ranks < self.k]


def _to_padded_matrices(*tables: pa.Table) -> list[tuple[np.ndarray, np.ndarray]]:
    """Convert each table to ``(ids, matrix)``, sorted by id and zero-padded to a common width."""
    tables = [table.sort_by("id") for table in tables]
    ragged_arrays = [Ragged.from_lists(table["vector"]) for table in tables]
    width = max(vectors.lengths.max(initial=1) for vectors in ragged_arrays)
    results = []
    for table, vectors in zip(tables, ragged_arrays, strict=True):
        matrix = np.zeros((vectors.row_count, width), np.int64)
        matrix[np.arange(width) < vectors.lengths[:, None]] = vectors.values
        results.append((table["id"].to_numpy(), matrix))
    return results


def _pair_inner_products(
    left: np.ndarray, right: np.ndarray, pairs: np.ndarray
) -> np.ndarray:
    """Compute inner products for ``pairs``, given as flat indices into ``left @ right.T``.

    The full matrix product is faster when gathering the rows would copy more values than it contains.
    """
    if len(pairs) * left.shape[1] > len(left) * len(right):
        return (left @ right.T).take(pairs)
    rows, columns = np.divmod(pairs, len(right))
    return np.einsum("ij,ij->i", left[rows], right[columns])
