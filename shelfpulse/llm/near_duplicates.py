"""Near-duplicate detection using fast similarity sketches, LSH banding and exact Jaccard verification.

1. Compute a digest and a sketch of each text's shingle set, and keep one representative per distinct set.
2. Compare the sketches of representatives that share an LSH band. Direct and transitive potential
   matches form a candidate group.
3. Fetch only the candidates' texts and compare their full shingle sets within each candidate group.
4. Compute connected components from the verified matches.

When many texts are similar without being duplicates, steps 2 and 3 first count the shingles unique to
each text, which prunes most pairs without comparing them.

Every match is verified on the full shingle sets. A pair exactly at the threshold is missed with a
probability of at most twice ``FALSE_NEGATIVE_RATE``, and more similar pairs far less often.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfpulse.llm.batches import sliced_udf, unique_column_name, sanitize_text
from shelfpulse.llm.linking import CandidateFilter, link_within_groups
from shelfpulse.llm.similarity_sketch import SKETCH_SIZE, JaccardCriterion
from shelfpulse.operators.graphs import connected_components
from shelfpulse.operators.lookup import LookupTable
from shelfpulse.storage.scratch import materialize

BLOCK_ROWS = 512
# When sizing blocks, a text counts as one row per this many bytes, rounded up.
BYTES_PER_ROW = 8192


def find_near_duplicates(
    docs: DataFrame,
    resemblance: JaccardCriterion = JaccardCriterion(),
    text_column: str = "text",
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    ``component_id`` is the smallest id in the connected component, and that document is the one kept.
    Texts that are null or have no words never match. Rows with a null id never match either; they are kept
    with a null component. Duplicate rows each get a result row. Other columns are ignored, and empty input
    gives empty output. ``block_rows`` limits how much a task compares at once and does not affect the result.
    """
    doc_id = F.col("doc_id").cast("long")
    text = sanitize_text(text_column)
    summary_udf = sliced_udf(
        docs.sparkSession,
        resemblance.summarize,
        "n_shingles long, digest binary, sketch binary",
    )
    summaries = docs.select(
        doc_id.alias("id"),
        F.octet_length(text).alias("bytes"),
        summary_udf(text).alias("summary"),
    )
    summaries = materialize(summaries.select("id", "bytes", "summary.*"))
    representatives = materialize(
        summaries.where(F.col("id").isNotNull() & (F.col("n_shingles") > 0))
        .groupBy("digest")
        .agg(
            F.min("id").alias("id"),
            F.count("*").alias("copies"),
            F.max("bytes").alias("bytes"),
            F.first("sketch").alias("sketch"),
        )
    )

    texts = docs.select(doc_id.alias("id"), text.alias("payload"))
    prefilter = partial(screen_by_own_shingles, resemblance, summaries)
    candidate_groups = _find_candidate_groups(
        representatives, resemblance, partial(prefilter, texts), block_rows
    )
    texts = _fetch_texts(texts, candidate_groups.select("id").distinct())
    edges = link_within_groups(
        candidate_groups, texts, resemblance.exact_test, partial(prefilter, texts)
    )
    components = connected_components(edges)

    digest_roots = (
        representatives.join(components.withColumnRenamed("node", "id"), "id", "left")
        .where((F.col("copies") > 1) | F.col("root").isNotNull())
        .select("digest", F.coalesce("root", "id").alias("root"))
    )
    component_id = F.when(F.col("id").isNotNull(), F.coalesce("root", "id"))
    return (
        LookupTable(digest_roots, ["digest"])
        .join(summaries, spread_by="id", how="left")
        .select(
            F.col("id").alias("doc_id"),
            "n_shingles",
            component_id.alias("component_id"),
            component_id.eqNullSafe(F.col("id")).alias("kept"),
        )
    )


def drop_near_duplicates(
    docs: DataFrame,
    resemblance: JaccardCriterion = JaccardCriterion(),
    text_column: str = "text",
) -> DataFrame:
    """Return the rows of ``docs`` that :func:`find_near_duplicates` keeps, with all their columns.

    Rows that share an id are retained if any of them is kept, and are then deduplicated by text.
    """
    keep_column = unique_column_name(docs, "stays")
    keep_flags = find_near_duplicates(docs, resemblance, text_column).dropna(
        subset="doc_id"
    )
    keep_flags = keep_flags.groupBy("doc_id").agg(
        F.bool_or("kept").alias(keep_column), F.count("*").alias("rows")
    )
    duplicates = LookupTable(
        keep_flags.where(~F.col(keep_column) | (F.col("rows") > 1)).drop("rows"),
        ["doc_id"],
    )
    flagged_docs = duplicates.join(docs, spread_by="doc_id", how="left")
    deduplicated = flagged_docs.where(F.col(keep_column).isNull())
    if not duplicates.table.where(keep_column).isEmpty():
        deduplicated = deduplicated.unionByName(
            flagged_docs.where(keep_column).dropDuplicates(["doc_id", text_column])
        )
    return deduplicated.select(*(f"`{name}`" for name in docs.columns))


def screen_by_own_shingles(
    resemblance: JaccardCriterion, sizes: DataFrame, texts: DataFrame, ids: DataFrame
) -> DataFrame:
    """Filter ``ids`` to those that could match another of them, returning ``id`` and ``is_fringe``.

    Let r be the number of shingles unique to a text divided by the number it shares. The similarity of
    two texts is at most 1 / (1 + r + r'). A text is dropped if this bound is below the threshold even for
    r' = 0. It is marked as fringe if the bound is below it for r' = r, so two fringe texts can never match.

    ``sizes`` has ``n_shingles`` and ``texts`` has ``payload`` for each row. An id with multiple rows is
    treated as if its smallest set contained all their shared shingles, which errs on the side of keeping it.
    """
    id_lookup = LookupTable(ids, ["id"])
    shingles_udf = sliced_udf(ids.sparkSession, resemblance.shingles, "array<long>")
    unique_counts = (
        id_lookup.join(texts, spread_by="payload")
        .select("id", F.explode(shingles_udf("payload")).alias("shingle"))
        .groupBy("shingle")
        .agg(F.count("*").alias("holders"), F.min("id").alias("id"))
        .where(F.col("holders") == 1)
        .groupBy("id")
        .agg(F.count("*").alias("own"))
    )
    totals = sizes.groupBy("id").agg(
        F.sum("n_shingles").alias("total"), F.min("n_shingles").alias("size")
    )
    size = F.col("size")
    shared_count = F.col("total") - F.coalesce("own", F.lit(0))
    numerator, denominator = resemblance.fraction.as_integer_ratio()
    return (
        id_lookup.table.join(totals, "id")
        .join(unique_counts, "id", "left")
        .where(shared_count * denominator >= size * numerator)
        .select(
            "id",
            (shared_count * denominator < (2 * size - shared_count) * numerator).alias(
                "is_fringe"
            ),
        )
    )


def _fetch_texts(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """Materialize the texts for ``ids``, dropping duplicate rows that would otherwise all land in one cell."""
    id_lookup = LookupTable(ids, ["id"])
    fetched = materialize(id_lookup.join(texts, spread_by="payload"))
    return (
        fetched
        if fetched.count() == id_lookup.rows
        else materialize(fetched.distinct())
    )


def _find_candidate_groups(
    representatives: DataFrame,
    resemblance: JaccardCriterion,
    prefilter: CandidateFilter,
    block_rows: int,
) -> DataFrame:
    """Group potential matches using LSH, returning ``group``, ``id`` and a ``weight`` based on text size."""
    band_length = resemblance.band_length
    bands = representatives.select(
        "id",
        "sketch",
        F.explode(F.lit(list(range(SKETCH_SIZE // band_length)))).alias("band"),
    )
    bucket = F.xxhash64(
        "band", F.substring("sketch", F.col("band") * band_length + 1, band_length)
    )
    buckets = bands.select(
        bucket.alias("group"), "id", F.lit(1 / block_rows).alias("weight")
    )
    sketches = representatives.select("id", F.col("sketch").alias("payload"))
    components = connected_components(
        link_within_groups(buckets, sketches, resemblance.sketch_test, prefilter)
    )
    weight = F.ceil(F.col("bytes") / BYTES_PER_ROW) / block_rows
    return materialize(
        representatives.join(components.withColumnRenamed("node", "id"), "id").select(
            F.col("root").alias("group"), "id", weight.alias("weight")
        )
    )
