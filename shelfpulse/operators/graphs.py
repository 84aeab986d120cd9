"""Iterative algorithms on word graphs, implemented with joins and aggregations."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from shelfpulse.operators.lookup import LookupTable
from shelfpulse.session import get_shuffle_partitions
from shelfpulse.storage.scratch import materialize

EDGES_PER_SHARD = 100_000
ITERATIONS_PER_TABLE = 5
# Values are rebroadcast on every iteration, so the threshold is lower than for a single join.
REPEATED_BROADCAST_BYTES = 8 * 2**20


def _symmetrize_edges(
    edges: DataFrame, source_column: str, target_column: str
) -> DataFrame:
    """Emit each edge in both directions, with its endpoints as ``source`` and ``target``."""
    directions = [
        F.struct(F.col(source).alias("source"), F.col(target).alias("target"))
        for source, target in (
            (source_column, target_column),
            (target_column, source_column),
        )
    ]
    return edges.select(
        F.inline(F.array(*directions)),
        *edges.drop(source_column, target_column).columns,
    )


class WordGraph:
    """An undirected graph in which each ``word_a, word_b`` row adds 1 to an edge's weight.

    A word's ``strength`` is the sum of its edge weights. Self-loops are dropped.
    """

    def __init__(self, pairs: DataFrame, links_per_shard: int = EDGES_PER_SHARD):
        edges = materialize(
            pairs.where(F.col("word_a") != F.col("word_b"))
            .groupBy(
                F.least("word_a", "word_b").alias("word_a"),
                F.greatest("word_a", "word_b").alias("word_b"),
            )
            .agg(F.count("*").alias("weight"))
        )
        self._edges = _symmetrize_edges(edges, "word_a", "word_b")
        nodes = self._edges.groupBy(F.col("source").alias("word")).agg(
            F.sum("weight").alias("strength"),
            F.ceil(F.count("*") / links_per_shard).cast("int").alias("shards"),
        )
        self._nodes = nodes.withColumn("id", F.monotonically_increasing_id())

    def rank(self, damping: float, iterations: int) -> DataFrame:
        """Compute weighted PageRank as ``value``, initialized to 1 so values sum to the node count."""
        return self._iterate(
            self._nodes.withColumns({"start": F.lit(1.0), "base": F.lit(1 - damping)}),
            lambda source, target: damping * F.col("weight") / source.strength,
            iterations,
        )

    def propagate(self, fixed: Column, iterations: int) -> DataFrame:
        """Iteratively set each word's ``value`` to the weighted mean of its neighbours, starting from 0.

        Words for which ``fixed`` is not null are clamped to that value.
        """
        initial_value = F.coalesce(fixed, F.lit(0.0))
        return self._iterate(
            self._nodes.withColumns(
                {
                    "start": initial_value,
                    "base": initial_value,
                    "is_free": fixed.isNull(),
                }
            ),
            lambda source, target: F.when(
                target.is_free, F.col("weight") / target.strength
            ),
            iterations,
        )

    def _iterate(
        self,
        nodes: DataFrame,
        factor: Callable[[Column, Column], Column],
        iterations: int,
    ) -> DataFrame:
        """Iterate ``value = base + sum(factor * neighbour's value)`` synchronously over all nodes.

        Edges are partitioned once and cached, so each iteration moves only values. If the nodes are
        small enough to broadcast, edges are partitioned by receiver and no shuffle is needed.
        Otherwise they are partitioned by sender, and the edges of high-degree nodes are sharded
        across tasks to limit skew.
        """
        node_lookup = LookupTable(
            nodes.select("word", F.struct(*nodes.drop("word").columns).alias("node")),
            ["word"],
        )
        nodes = node_lookup.table.select("word", "node.*")
        edges = node_lookup.join(
            self._edges, spread_by="target", word="source", node="sender"
        )
        edges = node_lookup.join(
            edges, spread_by="source", word="target", node="receiver"
        )
        sender = F.col("sender")
        receiver = F.col("receiver")
        edges = edges.select(
            sender.id.alias("sender"),
            F.pmod(F.hash(receiver.id), sender.shards).alias("shard"),
            F.coalesce(factor(sender, receiver), F.lit(0.0)).alias("factor"),
            receiver.id.alias("id"),
            receiver.shards.alias("shards"),
            receiver.base.alias("base"),
        )
        can_broadcast = (
            node_lookup.is_small and node_lookup.bytes <= REPEATED_BROADCAST_BYTES
        )
        partition_keys, join_hint = (
            (["id"], "broadcast")
            if can_broadcast
            else (["sender", "shard"], "shuffle_hash")
        )
        edges = edges.repartition(
            get_shuffle_partitions(nodes.sparkSession), *partition_keys
        ).persist()
        replicate_exprs = (
            "id AS sender",
            "explode(sequence(0, shards - 1)) AS shard",
            "value",
        )
        update_exprs = (
            F.expr("max(shards) AS shards"),
            F.expr("max(base) + sum(factor * value) AS value"),
        )
        try:
            edges.count()
            values = nodes.select("id", "shards", F.col("start").alias("value"))
            for iteration in range(1, iterations + 1):
                messages = values.selectExpr(*replicate_exprs).hint(join_hint)
                values = (
                    edges.join(messages, ["sender", "shard"])
                    .groupBy("id")
                    .agg(*update_exprs)
                )
                if iteration % ITERATIONS_PER_TABLE == 0 or iteration == iterations:
                    values = materialize(values)
        finally:
            edges.unpersist()
        return nodes.join(values, "id").select("word", "strength", "value")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` of the undirected ``edges`` (``source``, ``target``) with its ``root``.

    The root is the smallest node of the component. Alternating large-star and small-star steps
    (Kiveris et al., 2014) contracts even a long chain in a logarithmic number of iterations, never
    increases the edge count, and needs only the minimum neighbour of a high-degree node.
    """
    source = F.col("source")
    target = F.col("target")
    min_node = F.col("smallest")
    # Edges always point from the larger node to the smaller one.
    edges = materialize(
        edges.select(
            F.greatest(source, target).alias("source"),
            F.least(source, target).alias("target"),
        )
        .where(source != target)
        .distinct()
    )
    while True:
        neighbours = _symmetrize_edges(edges, "source", "target")
        observation = Observation()
        minima = neighbours.groupBy("source").agg(
            F.least(F.min("target"), source).alias("smallest"),
            F.count("*").alias("degree"),
        )
        unconverged_count = F.count_if(
            (min_node != source) & (F.col("degree") > 1)
        ).alias("unsettled")
        minima = LookupTable(
            minima.observe(observation, unconverged_count).drop("degree"), ["source"]
        )
        if not observation.get["unsettled"]:
            return minima.table.select(source.alias("node"), min_node.alias("root"))

        large_star = minima.join(
            neighbours.where(target > source), spread_by="target"
        ).select(target.alias("source"), min_node.alias("target"))
        minima = LookupTable(
            large_star.groupBy("source").agg(F.min("target").alias("smallest")),
            ["source"],
        )
        new_source = F.when(target == min_node, source).otherwise(target)
        edges = materialize(
            minima.join(large_star, spread_by="target")
            .select(new_source.alias("source"), min_node.alias("target"))
            .distinct()
        )
