"""Tests for top-k search against brute-force k-nearest neighbors."""

import numpy as np
import pytest

from shelfpulse.llm import reports, reports_sql
from shelfpulse.llm.search import Block, TileSearch, quantize, top_k
from shelfpulse.storage.parquet import create_local_df
from tests.llm.support import run_sql
from tests.support import assert_same_rows, get_physical_plan, collect_sorted_rows

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<bigint>"


def brute_force_knn(matrix, query_ids, k, metric):
    results = []
    for query_id in query_ids:
        scores = (
            matrix @ matrix[query_id]
            if metric == "inner_product"
            else -((matrix - matrix[query_id]) ** 2).sum(axis=1)
        )
        ranked_ids = sorted(
            set(range(len(matrix))) - {query_id},
            key=lambda neighbor_id: (-scores[neighbor_id], neighbor_id),
        )
        results += [
            (query_id, rank, neighbor_id, scores[neighbor_id])
            for rank, neighbor_id in enumerate(ranked_ids[:k], 1)
        ]
    return results


def random_walk_vectors(count, dim):
    return np.random.default_rng(3).integers(-9, 10, (count, dim)).cumsum(axis=1)


@pytest.mark.parametrize("metric", ["inner_product", "euclidean"])
def test_multi_block_search_with_duplicate_vectors_matches_brute_force(spark, metric):
    matrix = random_walk_vectors(900, 37)
    matrix[::3] = matrix[0]
    vectors_df = create_local_df(spark, enumerate(matrix.tolist()), EMBEDDING_SCHEMA)
    neighbors_df = top_k(
        vectors_df.where("vec_id % 4 = 0"),
        vectors_df,
        5,
        metric,
        components_per_block=6000,
    )
    assert collect_sorted_rows(neighbors_df) == brute_force_knn(
        matrix, range(0, 900, 4), 5, metric
    )
    assert "Cartesian" not in get_physical_plan(
        neighbors_df
    ) and "Broadcast" not in get_physical_plan(neighbors_df)


@pytest.mark.parametrize("metric", ["inner_product", "euclidean"])
def test_bounds_prune_most_pairs_without_losing_true_neighbors(metric):
    matrix = random_walk_vectors(400, 64)
    block = Block(np.arange(400), matrix)
    expected = brute_force_knn(matrix, range(400), 3, metric)
    thresholds = np.array([score for _, rank, _, score in expected if rank == 3], float)
    candidates = set(
        TileSearch(3, metric, skip_own_id=True).survivors(block, block, thresholds)
    )
    assert {
        400 * query_id + neighbor_id for query_id, _, neighbor_id, _ in expected
    } <= candidates
    assert len(candidates) < 0.05 * 400**2


def test_skewed_id_is_deduplicated_by_best_score(spark):
    matrix = random_walk_vectors(300, 8)
    ids = np.where(np.arange(300) % 3, np.arange(300), 0)
    vectors_df = create_local_df(
        spark, zip(ids.tolist(), matrix.tolist(), strict=True), EMBEDDING_SCHEMA
    )
    expected = []
    for query_id in (0, 1):
        scores = (matrix[ids == query_id] @ matrix.T).max(axis=0)
        ranked = sorted(
            (-scores[ids == neighbor_id].max(), neighbor_id)
            for neighbor_id in set(ids) - {query_id}
        )
        expected += [
            (query_id, rank, neighbor_id, -neg_score)
            for rank, (neg_score, neighbor_id) in enumerate(ranked[:20], 1)
        ]
    assert (
        collect_sorted_rows(
            top_k(
                vectors_df.where("vec_id < 2"), vectors_df, 20, components_per_block=400
            )
        )
        == expected
    )


def test_handles_edge_case_vectors(spark):
    rows = [
        (0, [2, 1]),
        (0, [2, 1]),
        (1, [3]),
        (1, [1]),
        (2, []),
        (3, None),
        (4, [1, None]),
        (None, [9, 9]),
    ]
    rows += [(5, [2**60 + 1, 1, 7]), (6, [-(2**63), 0])]
    vectors_df = create_local_df(spark, rows, EMBEDDING_SCHEMA).selectExpr(
        "*", "1 AS id", "2 AS score", "3 AS block"
    )
    assert collect_sorted_rows(
        top_k(vectors_df.where("vec_id = 0"), vectors_df, 10)
    ) == [
        (0, 1, 5, 2**61 + 3),
        (0, 2, 1, 6),
        (0, 3, 2, 0),
        (0, 4, 6, -(2**63)),
    ]
    assert (
        top_k(vectors_df.limit(0), vectors_df, 3).count()
        == top_k(vectors_df, vectors_df.limit(0), 3).count()
        == 0
    )


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(spark):
    values = [0.3, -0.3, float("nan"), float("-inf"), None, 1e30]
    vectors_df = create_local_df(
        spark, [(1, values)], "vec_id int, embedding array<float>"
    )
    assert collect_sorted_rows(vectors_df.select(quantize("embedding", 8))) == [
        ([2, -3, None, None, None, 2**63 - 1],)
    ]
    with pytest.raises(TypeError, match="whole numbers"):
        top_k(vectors_df, vectors_df, 1)


def test_report_matches_reference_sql(spark, medium_dir):
    actual = reports.nearest_embeddings(spark, medium_dir).toArrow()
    assert_same_rows(actual, run_sql(medium_dir, reports_sql.NEAREST_EMBEDDINGS_SQL))
