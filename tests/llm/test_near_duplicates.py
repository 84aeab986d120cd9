"""Tests for near-duplicate detection against brute-force pairwise Jaccard similarity."""

import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from shelfpulse.llm import reports, reports_sql
from shelfpulse.llm.batches import Ragged, lengths_to_offsets
from shelfpulse.llm.linking import build_unmatched_cells
from shelfpulse.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicates,
    screen_by_own_shingles,
)
from shelfpulse.llm.similarity_sketch import (
    SKETCH_SIZE,
    JaccardCriterion,
    fast_similarity_sketch,
    shingle_sets,
)
from shelfpulse.session import settings
from shelfpulse.storage.parquet import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    collect_ordered_values,
    run_sql,
)
from tests.support import assert_same_rows, collect_sorted_rows


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width, 0) + 1)
    } - {()}


def brute_force_clusters(texts, width):
    doc_shingles = [shingles(text, width) for text in texts]
    roots = list(range(len(doc_shingles)))
    for i, left in enumerate(doc_shingles):
        for j, right in enumerate(doc_shingles[:i]):
            if left and 100 * len(left & right) >= 80 * len(left | right):
                min_root, max_root = sorted((roots[i], roots[j]))
                roots = [min_root if root == max_root else root for root in roots]
    return [
        (doc_id, len(doc_shingles[doc_id]), root, root == doc_id)
        for doc_id, root in enumerate(roots)
    ]


def numbered_words(start, end):
    return [f"w{number}" for number in range(start, end)]


def apply_random_edits(rng, words, num_edits):
    words = list(words)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"e{rng.getrandbits(40)}"
    return words


@pytest.mark.parametrize("width", [1, 2, 5])
def test_shingle_set_sizes_match_reference(width):
    texts = [text or "" for text in EDGE_CASE_TEXTS] + ["A b a B a", "É é"]
    assert shingle_sets(pa.array(texts), width).lengths.tolist() == [
        len(shingles(text, width)) for text in texts
    ]


@pytest.mark.parametrize("union", [5, 100, 5000])
def test_sketches_fill_every_bin_and_estimate_jaccard_similarity(union):
    elements = np.random.default_rng(union).integers(0, 2**63, (200, union), np.uint64)
    full_sketches, subset_sketches = (
        fast_similarity_sketch(
            Ragged(elements[:, :size].ravel(), lengths_to_offsets([size] * 200))
        )
        for size in (union, union * 4 // 5)
    )
    estimates = (full_sketches == subset_sketches).mean(axis=1)
    assert (subset_sketches >> 32 < 2 * SKETCH_SIZE).all()
    assert estimates.mean() == pytest.approx(0.8, abs=0.006)
    assert estimates.std() < 1.15 * (0.8 * 0.2 / SKETCH_SIZE) ** 0.5


def test_links_pairs_at_threshold_but_not_below(spark):
    texts = []
    for pair in range(400):
        words = numbered_words(1000 * pair, 1000 * pair + 101)
        texts += [" ".join(words), " ".join(words[: 81 - pair % 2])]
    kept_flags = collect_ordered_values(
        find_near_duplicates(
            documents(spark, texts), JaccardCriterion(shingle_words=2)
        ),
        "kept",
    )
    assert kept_flags == [True, False, True, True] * 200


@pytest.mark.usefixtures("without_broadcasts")
def test_skewed_groups_with_outliers_match_brute_force(spark):
    rng = random.Random(4)
    base = numbered_words(0, 120)
    corpus = [apply_random_edits(rng, base, rng.randint(0, 9)) for _ in range(150)]
    for _ in range(25):
        outlier = apply_random_edits(rng, base, 9)
        corpus += [outlier, apply_random_edits(rng, outlier, 2)]
    corpus += [
        numbered_words(start, start + 100) for start in range(1000, 1300, 10)
    ] + [base] * 100
    texts = [" ".join(words) for words in corpus] + EDGE_CASE_TEXTS * 2
    rng.shuffle(texts)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        actual = collect_sorted_rows(
            find_near_duplicates(
                documents(spark, texts),
                JaccardCriterion(shingle_words=2),
                block_rows=16,
            )
        )
    assert actual == brute_force_clusters(texts, 2)


def page(page_id, num_unique):
    """Return 80 shared template words followed by ``num_unique`` words unique to this page."""
    return numbered_words(0, 80) + numbered_words(
        1000 * (page_id + 1), 1000 * (page_id + 1) + num_unique
    )


def test_prefilter_keeps_candidates_exactly_at_threshold(spark):
    pages = [
        *enumerate(
            page(page_id, num_unique)
            for page_id, num_unique in enumerate([0, 10, 11, 20, 21, 60])
        ),
        (5, page(6, 5)),
    ]
    rows = [(page_id, " ".join(words), len(words)) for page_id, words in pages]
    texts_df = create_local_df(
        spark, rows, "id bigint, payload string, n_shingles bigint"
    )
    candidates_df = screen_by_own_shingles(
        JaccardCriterion(shingle_words=1),
        texts_df,
        texts_df,
        texts_df.select("id").distinct(),
    )
    assert collect_sorted_rows(candidates_df) == [
        (0, False),
        (1, False),
        (2, True),
        (3, True),
        (5, False),
    ]


@pytest.mark.parametrize("first_kept", [0, 392], ids=["all parts", "one block"])
def test_unmatched_cells_cover_all_candidate_pairs_with_bounded_replication(
    spark, first_kept
):
    matched_ids = range(40)
    core_ids = {0, 1, *range(392, 400)}
    rows = [
        (7, doc_id, 1 / 8, 0, 0 if doc_id in matched_ids else doc_id)
        for doc_id in range(400)
    ]
    skewed_df = create_local_df(
        spark, rows, "group bigint, id bigint, weight double, pivot bigint, root bigint"
    )
    cells_df = build_unmatched_cells(
        skewed_df,
        lambda ids_df: ids_df[ids_df.id >= first_kept].withColumn(
            "is_fringe", ~ids_df.id.isin(core_ids)
        ),
    )
    ids_by_cell = defaultdict(list)
    for cell, doc_id in collect_sorted_rows(cells_df, "cell", "id"):
        ids_by_cell[cell].append(doc_id)
    covered_pairs = {
        pair
        for members in ids_by_cell.values()
        for pair in combinations(sorted(members), 2)
    }
    unresolved_pairs = (
        pair
        for pair in combinations(range(first_kept, 400), 2)
        if pair[1] not in matched_ids
    )
    assert covered_pairs >= {
        pair for pair in unresolved_pairs if core_ids.intersection(pair)
    }
    assert sum(map(len, ids_by_cell.values())) < 4 * 400


def test_templated_pages_match_brute_force(spark):
    rng = random.Random(6)
    corpus = [page(page_id, rng.randint(11, 40)) for page_id in range(300)] + [
        page(300, 8),
        page(301, 9),
    ]
    corpus += [words + ["again"] for words in corpus[:10]]
    texts = [" ".join(words) for words in corpus]
    rng.shuffle(texts)
    expected = brute_force_clusters(texts, 1)
    assert 200 < sum(is_kept for *_, is_kept in expected) < 295
    assert (
        collect_sorted_rows(
            find_near_duplicates(
                documents(spark, texts), JaccardCriterion(1), block_rows=8
            )
        )
        == expected
    )


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = " ".join(numbered_words(0, 60))
    rows = [
        (7, text),
        (3, text.upper() + " more"),
        (3, text.upper() + " more"),
        (4, "own"),
        (5, None),
        (6, None),
    ]
    docs_df = create_local_df(
        spark, [*rows, (None, text)], "doc_id bigint, text string"
    )
    docs_df = docs_df.selectExpr(
        "1 AS stays", "*", "2 AS id", "3 AS kept", "4 AS `a.b`"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "stays") == [
        (None, 1),
        (3, 1),
        (4, 1),
        (5, 1),
        (6, 1),
    ]


def test_report_matches_reference_sql(spark, medium_dir):
    actual = reports.duplicate_components(spark, medium_dir).toArrow()
    assert_same_rows(actual, run_sql(medium_dir, reports_sql.DUPLICATE_COMPONENTS_SQL))
