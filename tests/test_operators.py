"""Tests for the skew-resistant operators, checked against brute-force implementations."""

import itertools
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from shelfpulse.functions.times import MINUTE
from shelfpulse.operators import cooccurrence, topic_health
from shelfpulse.operators.cooccurrence import WordSets
from shelfpulse.operators.graphs import WordGraph, connected_components
from shelfpulse.operators.lookup import LookupTable
from shelfpulse.operators.ranking import limit_by_id, add_row_numbers
from shelfpulse.operators.series import (
    greatest,
    least,
    aggregate_preceding,
    smooth_exponentially,
    total,
)
from shelfpulse.session import settings
from shelfpulse.sources.offset_ranges import get_batch_end_offsets, build_offset_index
from shelfpulse.storage.parquet import create_local_df
from tests.support import at, create_reviews_df, collect_sorted_rows


@pytest.fixture(autouse=True)
def many_partitions(spark):
    """Disable AQE partition coalescing so these small shuffles keep multiple partitions."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.mark.parametrize("descending", [False, True])
def test_running_aggregates_span_two_block_levels(spark, descending):
    rng = random.Random(2)
    rows = [
        (rng.choice("aab"), step, rng.choice([None, *range(-9, 9)]))
        for step in range(-150, 150)
    ]
    result_df = aggregate_preceding(
        create_local_df(spark, rows, "key string, step int, value int"),
        ["key"],
        "step",
        [F.shiftright("step", 2), F.shiftright("step", 5)],
        descending,
        sum=total(F.col("value")),
        high=greatest(F.col("value")),
        low=least(F.col("value")),
    )
    expected, seen = [], defaultdict(list)
    for key, step, value in reversed(rows) if descending else rows:
        preceding = [x for x in seen[key] if x is not None]
        expected.append(
            (
                key,
                step,
                value,
                sum(preceding),
                max(preceding, default=None),
                min(preceding, default=None),
            )
        )
        seen[key].append(value)
    assert collect_sorted_rows(result_df) == sorted(expected)


@pytest.mark.parametrize("weight", [0.01, 0.3, 0.999])
def test_exponential_smoothing_matches_recurrence_on_long_series(spark, weight):
    rng = random.Random(3)
    values = [rng.uniform(-1, 1) for _ in range(3000)]
    series_df = create_local_df(
        spark, enumerate(values), "step bigint, value double"
    ).withColumn("key", F.lit("a"))
    actual = collect_sorted_rows(
        smooth_exponentially(series_df, ["key"], "step", "value", weight),
        "step",
        "smoothed",
    )
    expected = itertools.accumulate(
        values, lambda level, value: weight * value + (1 - weight) * level
    )
    assert [level for _, level in actual] == pytest.approx(list(expected), abs=1e-13)


def test_row_numbers_are_global_across_range_partitions_with_skewed_key(spark):
    df = spark.range(900).withColumn("score", F.greatest(F.col("id") % 7, F.lit(3)))
    expected = sorted(range(900), key=lambda row_id: (-max(row_id % 7, 3), row_id))
    assert collect_sorted_rows(
        add_row_numbers(df, [F.desc("score"), "id"], "place"), "place", "id"
    ) == list(enumerate(expected, 1))


@pytest.mark.parametrize("count", [0, 1, 3, 7, 8, 9, 50])
def test_limit_by_id_returns_smallest_ids_despite_gaps(spark, count):
    ids = [-(2**63), -70_000, -1, 0, 1, 2, 65_535, 65_536, 10**12, 2**63 - 1]
    df = create_local_df(spark, [(row_id,) for row_id in reversed(ids)], "id bigint")
    assert [
        row_id for (row_id,) in collect_sorted_rows(limit_by_id(df, "id", count))
    ] == ids[:count]


@pytest.mark.parametrize("words_in_plan", [0, 100])
@pytest.mark.parametrize("short_review_words", [0, 5, 12, 100])
def test_candidate_pruning_keeps_all_frequent_pairs(
    spark, monkeypatch, short_review_words, words_in_plan
):
    monkeypatch.setattr(cooccurrence, "MAX_WORDS_IN_PLAN", words_in_plan)
    monkeypatch.setattr(cooccurrence, "BLOCK_WORDS", 3)
    rng = random.Random(4)
    vocabulary = [f"w{i:02}" for i in range(60)]
    weights = [1 / (i + 1) for i in range(60)]
    texts = [
        rng.choices(vocabulary, weights, k=rng.choice([0, 2, 4, 6, 9, 9, 40]))
        for _ in range(200)
    ]
    long_text = max(texts, key=lambda text: len(set(text)))
    texts += [long_text] * 2 + [[*long_text, f"once{i}"] for i in range(3)]
    doc_freq = Counter(word for text in texts for word in set(text))
    pair_counts = Counter(
        pair for text in texts for pair in itertools.combinations(sorted(set(text)), 2)
    )
    expected = {
        pair: count
        for pair, count in pair_counts.items()
        if count >= max(4, *(doc_freq[w] // 4 for w in pair))
    }

    word_sets = WordSets(
        create_reviews_df(spark, [None, *map(" ".join, texts)]), [], short_review_words
    )
    actual = word_sets.frequent_pairs(
        F.greatest(F.lit(4), F.expr("reviews div 4"))
    ).collect()
    assert sorted((tuple(sorted(row[:2])), row.together) for row in actual) == sorted(
        expected.items()
    )
    assert word_sets.review_count == sum(map(bool, texts))


def test_pairs_from_long_reviews_are_balanced_across_partitions(spark):
    word_sets_df = spark.range(0, 10, 1, 1).selectExpr(
        "id AS message_id", "sequence(1, 4000) AS entries", "1 AS copies"
    )
    pair_count_expr = (
        "sum(coalesce(array_size(partners), (size(entries) - 1) / 2) * size(entries))"
    )
    loads_df = (
        cooccurrence._block_pairs(word_sets_df)
        .groupBy(F.spark_partition_id())
        .agg(F.expr(pair_count_expr))
    )
    loads = [load for _, load in loads_df.collect()]
    assert (
        sum(loads) == 10 * 4000 * 3999 / 2
        and len(loads) >= 8
        and max(loads) < 1.5 * sum(loads) / len(loads)
    )


@pytest.mark.parametrize("broadcast", [True, False])
def test_pagerank_is_unaffected_by_hub_sharding(spark, request, broadcast):
    if not broadcast:
        request.getfixturevalue("without_broadcasts")
    edges = [("hub", f"w{i}") for i in range(30)] + [
        ("w1", "w2"),
        ("w2", "w1"),
        ("w3", "hub"),
        ("x", "y"),
    ]
    directed_edges = edges + [edge[::-1] for edge in edges]
    degree = Counter(word for word, _ in directed_edges)
    scores = dict.fromkeys(degree, 1.0)
    for _ in range(7):
        scores = {
            word: 0.15
            + 0.85
            * sum(
                scores[dst] / degree[dst] for src, dst in directed_edges if src == word
            )
            for word in scores
        }
    edges_df = create_local_df(
        spark, [*edges, ("alone", "alone"), ("x", None)], "word_a string, word_b string"
    )
    ranked_df = WordGraph(edges_df, links_per_shard=4).rank(damping=0.85, iterations=7)
    assert dict(collect_sorted_rows(ranked_df, "word", "value")) == pytest.approx(
        scores
    )


def test_connected_components_on_long_chain_star_and_cycle(spark):
    chain = random.Random(6).sample(range(150), 150)
    star_edges = [(260, leaf) for leaf in range(200, 260)]
    edges = [
        *itertools.pairwise(chain),
        *star_edges,
        *star_edges,
        (300, 301),
        (301, 302),
        (302, 300),
    ]
    roots_df = connected_components(
        create_local_df(spark, edges, "source int, target int")
    )
    components = (range(150), range(200, 261), range(300, 303))
    assert collect_sorted_rows(roots_df) == [
        (node, component[0]) for component in components for node in component
    ]


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize("how", ["inner", "left"])
def test_large_lookup_join_distributes_hot_keys_across_partitions(spark, how):
    join_key = F.expr("CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN NULL ELSE id END").alias(
        "key"
    )
    skewed_df = spark.range(3000).select(join_key, "id")
    lookup_df = spark.range(-1, 1500).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("double")
    )
    joined_df = LookupTable(lookup_df, ["key"]).join(skewed_df, spread_by="id", how=how)

    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed_df.join(lookup_df, "key", how)
    )
    key_partitions = (
        joined_df.select("key", F.spark_partition_id().alias("task"))
        .toArrow()
        .to_pylist()
    )
    for hot_key in {-1, None} if how == "left" else {-1}:
        assert len({row["task"] for row in key_partitions if row["key"] == hot_key}) > 1


def test_detects_gaps_within_and_between_offset_blocks(spark):
    missing_offsets = {
        *range(5, 7),
        1023,
        *range(3072, 5000),
        7168,
        *range(9000, 2**18 + 10),
    }
    offsets = [
        offset for offset in range(3, 2**18 + 3000) if offset not in missing_offsets
    ]
    rows = [(0, offset, at(0, offset)) for offset in offsets] + [(1, 6, at(0))]
    messages_df = create_local_df(
        spark, rows, "partition_no int, log_offset bigint, arrived_at timestamp_ntz"
    )
    assert collect_sorted_rows(topic_health.lost_offset_ranges(messages_df)) == [
        (0, lower + 1, upper - 1, upper - lower - 1, at(0, lower), at(0, upper))
        for lower, upper in itertools.pairwise(offsets)
        if upper - lower > 1
    ]


def test_duplicate_offset_does_not_mask_gap(spark):
    rows = [(0, offset, at(offset)) for offset in (-2, -1, 0, 1, 1, 3)]
    messages_df = create_local_df(
        spark, rows, "partition_no int, log_offset bigint, arrived_at timestamp_ntz"
    )
    assert collect_sorted_rows(topic_health.lost_offset_ranges(messages_df)) == [
        (0, 2, 2, 1, at(1), at(3))
    ]


@pytest.mark.parametrize("limit", [1, 7, 100])
def test_batch_sizes_stay_near_limit_with_skewed_partitions_and_gaps(spark, limit):
    rows = [(0, offset) for offset in range(-20, 200)] + [
        (1, 2**50 + 1000 * step) for step in range(90)
    ]
    rows += [(2, 5)] * min(limit, 2)
    offset_index = build_offset_index(
        create_local_df(spark, rows, "partition_no int, log_offset bigint"), limit
    )
    current_offsets, cumulative_counts = {}, [0]
    while (
        end_offsets := get_batch_end_offsets(current_offsets, offset_index, limit)
    ) != current_offsets:
        current_offsets = end_offsets
        cumulative_counts.append(
            sum(
                offset < current_offsets.get(str(partition), offset)
                for partition, offset in rows
            )
        )
    *earlier_sizes, last_size = (
        after - before for before, after in itertools.pairwise(cumulative_counts)
    )
    assert cumulative_counts[-1] == len(rows) and 0 < last_size <= limit
    assert all(0.85 * limit <= size <= limit for size in earlier_sizes)


def test_late_counts_are_correct_when_tied_arrival_times_span_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(topic_health, "BLOCK_BITS", 4)
    rng = random.Random(7)
    rows = [
        (at(rng.choice([5, rng.randrange(12)])), at(rng.randrange(240) / 4))
        for _ in range(400)
    ]
    max_sent_before = {
        cutoff: max((sent for arrived, sent in rows if arrived < cutoff), default=at(0))
        for cutoff, _ in rows
    }
    expected = [
        (
            delay,
            sum(
                max_sent_before[arrived] - sent > delay * MINUTE
                for arrived, sent in rows
            ),
        )
        for delay in topic_health.CANDIDATE_DELAY_MINUTES
    ]
    messages_df = create_local_df(
        spark, rows, "arrived_at timestamp_ntz, sent_at timestamp_ntz"
    )
    assert (
        collect_sorted_rows(
            topic_health.count_late_by_delay(messages_df),
            "delay_minutes",
            "late_messages",
        )
        == expected
    )
