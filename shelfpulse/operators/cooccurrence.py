"""Co-occurrence analysis of words that are adjacent or appear in the same review."""

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from shelfpulse.functions import arrays, text
from shelfpulse.functions.numbers import exact_product
from shelfpulse.functions.polarity import build_lookup
from shelfpulse.operators.graphs import WordGraph, connected_components
from shelfpulse.operators.lookup import LookupTable
from shelfpulse.session import get_shuffle_partitions
from shelfpulse.storage.scratch import materialize

SHORT_REVIEW_WORDS = 64
MAX_WORDS_IN_PLAN = 20_000
BLOCK_WORDS = 256

# Sorting by these fields puts the word with fewer long reviews first in a pair, which makes lookups cheaper.
_ENTRY = ("long_reviews", "id", "reviews", "needed")

PairThreshold = Callable[[Column, Column], Column]


class WordSets:
    """The distinct words of each review. ``review_count`` counts reviews with at least one word."""

    def __init__(
        self,
        reviews: DataFrame,
        stop_words: Collection[str],
        short_review_words: int = SHORT_REVIEW_WORDS,
    ):
        words = F.array_distinct(text.words("review", stop_words))
        observation = Observation()
        word_sets = materialize(
            reviews.select("message_id", words.alias("words")).observe(
                observation, F.count_if(F.array_size("words") > 0).alias("reviews")
            )
        )
        self.review_count: int = observation.get["reviews"]
        self._sets = word_sets.withColumn(
            "is_long", F.array_size("words") > short_review_words
        )
        self._postings = self._sets.select(
            "message_id", "is_long", F.explode("words").alias("word")
        )

    def frequent_pairs(
        self, min_support: Column, pair_threshold: PairThreshold | None = None
    ) -> DataFrame:
        """Return exactly the pairs whose co-occurrence count meets both words' minimum support.

        ``min_support`` is a per-word threshold and may depend on the word's ``reviews`` count.
        ``pair_threshold`` derives an additional threshold from both words' review counts. The result
        has columns ``word_a``, ``word_b``, ``reviews_a``, ``reviews_b`` and ``together``.

        Enumerating all pairs is quadratic in review length. Four optimizations avoid that
        without losing any pairs:

        1. Prune words that do not meet their own minimum support.
        2. Deduplicate long reviews that are identical after pruning, using their count as a weight.
        3. Skip pairs in which one word's review count is below the other's minimum support.
        4. In long reviews, pair only words that meet their minimum support in long reviews alone.
           Any other frequent pair must also occur in a short review, and is looked up in the long
           reviews only if it could still reach the threshold.

        The remaining words of a long review are split into blocks, and the block pairs are
        distributed across all tasks.
        """
        vocabulary = LookupTable(
            self._postings.groupBy("word")
            .agg(
                F.count("*").alias("reviews"),
                F.count_if("is_long").alias("long_reviews"),
            )
            .withColumn("needed", min_support)
            .where(F.col("reviews") >= F.col("needed"))
            .withColumn("id", F.monotonically_increasing_id()),
            ["word"],
        )
        word_sets = self._as_entries(vocabulary)
        short_sets = word_sets.where(~F.col("is_long")).select(
            "entries", F.lit(1).alias("copies")
        )
        long_sets = materialize(
            word_sets.where("is_long")
            .groupBy("entries")
            .agg(F.count("*").alias("copies"), F.min("message_id").alias("message_id"))
        )
        blocks = _block_pairs(
            long_sets.withColumn(
                "entries", F.filter("entries", _is_frequent_in_long_reviews)
            )
        )
        candidates = materialize(
            _candidate_pairs(
                short_sets.unionByName(blocks, allowMissingColumns=True), pair_threshold
            )
        )

        long_postings = long_sets.select(
            "message_id", "copies", F.explode("entries.id").alias("id")
        )
        long_matches = (
            _join_first_word_postings(
                candidates.where(F.col("uncounted") > 0), long_postings
            )
            .join(
                long_postings.select(F.col("id").alias("id_b"), "message_id"),
                ["id_b", "message_id"],
            )
            .select("id_a", "id_b", "needed", F.col("copies").alias("together"))
        )
        pairs = (
            candidates.drop("uncounted")
            .unionByName(long_matches)
            .groupBy("id_a", "id_b", "needed")
            .agg(F.sum("together").alias("together"))
            .where(F.col("together") >= F.col("needed"))
        )
        for side in "ab":
            suffixed_columns = [
                F.col(name).alias(f"{name}_{side}")
                for name in ("id", "word", "reviews")
            ]
            pairs = pairs.join(vocabulary.table.select(*suffixed_columns), f"id_{side}")
        return pairs.select("word_a", "word_b", "reviews_a", "reviews_b", "together")

    def _as_entries(self, vocabulary: LookupTable) -> DataFrame:
        """Map each review's words to sorted vocabulary ``entries``, dropping out-of-vocabulary words.

        When minimum support is a fixed fraction of all reviews, the vocabulary stays small at any
        scale. A small vocabulary is inlined in the query plan to avoid shuffling every posting.
        """
        if vocabulary.is_small and vocabulary.rows <= MAX_WORDS_IN_PLAN:
            entries_by_word = {
                row.word: {name: row[name] for name in _ENTRY}
                for row in vocabulary.table.collect()
            }
            lookup_entry = build_lookup(
                entries_by_word, vocabulary.table.select(*_ENTRY).schema.simpleString()
            )
            entries = F.sort_array(F.array_compact(F.transform("words", lookup_entry)))
            return self._sets.select(
                "message_id", "is_long", arrays.evaluate_once(entries).alias("entries")
            )
        return (
            vocabulary.join(self._postings, spread_by="message_id")
            .groupBy("message_id", "is_long")
            .agg(F.sort_array(F.collect_list(F.struct(*_ENTRY))).alias("entries"))
        )


def _is_frequent_in_long_reviews(entry: Column) -> Column:
    return entry.long_reviews >= entry.needed


def _block_pairs(word_sets: DataFrame) -> DataFrame:
    """Emit each block of a set as ``entries``: once alone, and once per preceding block as ``partners``."""

    def get_block(index_column: str) -> Column:
        return F.slice("entries", F.col(index_column) * BLOCK_WORDS + 1, BLOCK_WORDS)

    last_block_index = F.expr(f"int((array_size(entries) - 1) div {BLOCK_WORDS:d})")
    return (
        word_sets.withColumn("later", F.explode(F.sequence(F.lit(0), last_block_index)))
        .withColumn("earlier", F.explode(F.sequence(F.lit(0), "later")))
        .withColumns(
            {
                "partners": F.when(F.expr("earlier < later"), get_block("earlier")),
                "entries": get_block("later"),
            }
        )
        .repartition(
            get_shuffle_partitions(word_sets.sparkSession),
            "message_id",
            "later",
            "earlier",
        )
        .select("entries", "partners", "copies")
    )


def _join_first_word_postings(pairs: DataFrame, postings: DataFrame) -> DataFrame:
    """Join each pair to its first word's postings, salted with one bucket per ``BLOCK_WORDS`` pairs of a word."""
    salt_counts = LookupTable(
        pairs.groupBy("id_a").agg(F.ceil(F.count("*") / BLOCK_WORDS).alias("salts")),
        ["id_a"],
    )
    salted = salt_counts.join(pairs, spread_by="id_b").withColumn(
        "salt", F.pmod(F.xxhash64("id_b"), "salts")
    )
    postings = salt_counts.join(
        postings.withColumnRenamed("id", "id_a"), spread_by="message_id"
    )
    replicated = postings.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.col("salts") - 1))
    ).drop("salts")
    return salted.join(replicated, ["id_a", "salt"])


def _candidate_pairs(
    word_sets: DataFrame, pair_threshold: PairThreshold | None
) -> DataFrame:
    """Generate the pairs that could meet their minimum support.

    ``together`` is the partial count and ``uncounted`` is an upper bound on the remainder. Each of a
    row's ``entries`` is paired with all its ``partners``, or with the preceding entries if that is null.
    """
    a, b = F.col("a"), F.col("b")
    uncounted = F.when(
        _is_frequent_in_long_reviews(a) & _is_frequent_in_long_reviews(b), 0
    ).otherwise(a.long_reviews)
    min_support = F.greatest(
        a.needed,
        b.needed,
        *([pair_threshold(a.reviews, b.reviews)] if pair_threshold else []),
    )
    partner_count = F.coalesce(F.array_size("partners"), "index")
    return (
        word_sets.select("*", F.posexplode("entries").alias("index", "b"))
        .where(partner_count > 0)
        .select(
            "*", F.explode(F.sequence(F.lit(0), partner_count - 1)).alias("earlier")
        )
        .select(
            F.get(F.coalesce("partners", "entries"), "earlier").alias("a"),
            "b",
            "copies",
        )
        .where(F.least(a.reviews, b.reviews) >= min_support)
        .groupBy(a.id.alias("id_a"), b.id.alias("id_b"))
        .agg(
            F.sum("copies").alias("together"),
            F.max(uncounted).alias("uncounted"),
            F.max(min_support).alias("needed"),
        )
        .where(F.col("together") + F.col("uncounted") >= F.col("needed"))
    )


def find_associations(
    word_sets: WordSets,
    min_count: int = 5,
    support_divisor: int = 1000,
    min_lift: int = 2,
) -> DataFrame:
    """Find frequent word pairs with a lift of at least ``min_lift``.

    A pair must occur in at least ``min_count`` reviews and ``1 / support_divisor`` of those with words.
    """
    min_support = max(min_count, -(-word_sets.review_count // support_divisor))
    observed = exact_product(F.col("together"), word_sets.review_count)
    expected = exact_product(F.col("reviews_a"), F.col("reviews_b"))
    return (
        word_sets.frequent_pairs(F.lit(min_support))
        .where(observed >= expected * min_lift)
        .select(
            F.least("word_a", "word_b").alias("word_a"),
            F.greatest("word_a", "word_b").alias("word_b"),
            "together",
            (observed.cast("double") / expected.cast("double")).alias("lift"),
        )
    )


def find_theme_groups(
    word_sets: WordSets, min_count: int = 5, jaccard_divisor: int = 5
) -> DataFrame:
    """Group words into connected components, each named after its most frequent word.

    Two words share an edge if they co-occur in at least ``min_count`` reviews and the Jaccard
    similarity of their review sets is at least ``1 / jaccard_divisor``.
    """
    min_support = F.expr(f"(reviews + {jaccard_divisor - 1:d}) div {jaccard_divisor:d}")
    # The union has a + b - together reviews, so an edge requires together >= (a + b) / (jaccard_divisor + 1).
    edges = word_sets.frequent_pairs(
        F.greatest(F.lit(min_count), min_support),
        lambda a, b: F.ceil((a + b) / (jaccard_divisor + 1)),
    )
    # Nodes sort by descending frequency, so the most frequent word becomes the root of its component.
    source, target = (
        F.struct(
            (-F.col(f"reviews_{side}")).alias("rarity"),
            F.col(f"word_{side}").alias("word"),
        )
        for side in "ab"
    )
    components = connected_components(
        edges.select(source.alias("source"), target.alias("target"))
    )
    members = components.select(
        F.col("node.word").alias("word"), F.col("root.word").alias("theme")
    )
    group_sizes = LookupTable(
        members.groupBy("theme").agg(F.count("*").alias("group_size")), ["theme"]
    )
    return group_sizes.join(members, spread_by="word").select(
        "word", "theme", "group_size"
    )


def rank_keywords(
    reviews: DataFrame,
    stop_words: Collection[str],
    damping: float = 0.85,
    iterations: int = 20,
) -> DataFrame:
    """Compute each word's TextRank ``score`` (Mihalcea and Tarau, 2004) on the graph of adjacent words."""
    bigrams = (
        reviews.select(
            arrays.evaluate_once(text.words("review", stop_words)).alias("words")
        )
        .select("words", arrays.posexplode_outer_as("words", "word_a"))
        .select("word_a", arrays.element_at_offset("words", 1).alias("word_b"))
    )
    return (
        WordGraph(bigrams).rank(damping, iterations).withColumnRenamed("value", "score")
    )
