"""Assign a unique surrogate to each PII entity in a corpus and rewrite the texts that mention it."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfpulse.functions.arrays import evaluate_once
from shelfpulse.llm.pii import detection, surrogates
from shelfpulse.llm.pii.names import NAME_KINDS
from shelfpulse.operators.lookup import LookupTable
from shelfpulse.storage.scratch import materialize

_ENTITY_KEYS = ["kind", "identity"]
_SPANS_SCHEMA = "array<struct<start: long, end: long, kind: string>>"


def replace_pii(docs: DataFrame, key: str, text_column: str = "text") -> DataFrame:
    """Replace PII and credentials in ``docs`` with surrogates and record their positions in ``pii_spans``.

    Detects email, IP and street addresses; phone, card, account and social security numbers; access keys
    and assigned passwords; and names in Latin, Cyrillic or Greek script, including later partial mentions.
    Entities map one-to-one to surrogates across the corpus, and the result is deterministic for a given
    corpus and ``key``. A digest of the key appears in query plans, so protect event logs like the key
    itself. Each span has a ``kind`` and zero-based ``start`` and ``end`` (exclusive) offsets in code
    points. Original values are never returned.

    Texts are scanned in full. Those without entities, including null and empty ones, are left unchanged,
    have no spans and are not shuffled. Duplicate rows are preserved and rewritten identically, empty input
    gives empty output, and other columns pass through, except that an existing ``pii_spans`` is overwritten.
    """
    if not key:
        raise ValueError("Surrogates need a key")
    scanned_docs = _find_candidates(docs.drop("pii_spans"), text_column)
    clean_docs = scanned_docs.where(~F.col("is_affected"))
    affected_docs = scanned_docs.where("is_affected")

    kind, value = F.col("kind"), F.col("value")
    mentions = (
        affected_docs.select(
            "row", F.posexplode("candidates").alias("place", "candidate")
        )
        .select("row", "place", "candidate.*")
        .withColumn("identity", surrogates.normalize_mention(kind, value))
    )
    surrogate_lookup = LookupTable(
        assign_surrogates(mentions.where(kind.isNotNull()), key), _ENTITY_KEYS
    )
    replacement = F.coalesce(
        surrogates.format_surrogate(kind, value, F.col("identity"), F.col("surrogate")),
        value,
    )
    end_offset = F.sum(F.col("gap") + F.length("written")).over(
        Window.partitionBy("row").orderBy("place")
    )
    span = F.struct((F.col("end") - F.length("written")).alias("start"), "end", "kind")
    edits = (
        surrogate_lookup.join(mentions, spread_by="row", how="left")
        .select("row", "place", "gap", "kind", replacement.alias("written"))
        .withColumn("end", end_offset)
        .groupBy("row")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "written"))).written.alias(
                "written"
            ),
            F.sort_array(F.collect_list(F.when(kind.isNotNull(), span))).alias(
                "pii_spans"
            ),
        )
    )
    text = F.array_join(
        F.zip_with(
            "gaps", "written", lambda gap, new_value: F.concat_ws("", gap, new_value)
        ),
        "",
    )
    rewritten = affected_docs.join(edits, "row").withColumn(
        "doc", F.col("doc").withField(text_column, text)
    )
    unchanged = clean_docs.withColumn("pii_spans", F.array().cast(_SPANS_SCHEMA))
    return unchanged.select("doc.*", "pii_spans").union(
        rewritten.select("doc.*", "pii_spans")
    )


def assign_surrogates(mentions: DataFrame, key: str) -> DataFrame:
    """Return a unique ``surrogate`` for each distinct ``kind`` and ``identity`` in ``mentions``.

    Each iteration generates a candidate for every pending entity. A candidate is rejected if it is already
    assigned, collides with that of an entity that sorts earlier, or is a real value in the corpus. Names
    are shared by many people, so they only need to differ from their own original. Candidates get longer
    when a format runs short of values, which guarantees termination.
    """
    kind = F.col("kind")
    identity = F.col("identity")
    attempt = F.col("attempt")
    is_name = kind.isin(*NAME_KINDS)
    namespace = F.when(is_name, "name").otherwise(kind).alias("space")
    seed = surrogates.derive_seed(key, kind, identity, attempt)
    candidate = surrogates.generate_surrogate(kind, identity, F.col("seed"), attempt)

    pending = materialize(
        mentions.select(*_ENTITY_KEYS).distinct().withColumn("attempt", F.lit(0))
    )
    reserved = pending.where(~is_name).select(namespace, identity.alias("surrogate"))
    assigned = None
    while True:
        accepted = materialize(
            pending.withColumn("seed", seed)
            .select(
                namespace, *_ENTITY_KEYS, evaluate_once(candidate).alias("surrogate")
            )
            .where(F.col("surrogate") != identity)
            .groupBy("space", "surrogate")
            .agg(F.min(F.struct(*_ENTITY_KEYS)).alias("entity"))
            .join(reserved, ["space", "surrogate"], "left_anti")
            .select("entity.*", "surrogate")
        )
        assigned = accepted if assigned is None else assigned.union(accepted)
        reserved = reserved.union(accepted.select(namespace, "surrogate"))
        if accepted.count() == pending.count():
            return assigned
        pending = materialize(
            pending.join(accepted, _ENTITY_KEYS, "left_anti").withColumn(
                "attempt", attempt + 1
            )
        )


def _find_candidates(docs: DataFrame, text_column: str) -> DataFrame:
    """Return each row as a ``doc`` struct with a row id, its PII ``candidates`` and the ``gaps`` around them.

    The result is materialized so that detection runs only once.
    """
    text = F.col("doc")[text_column]
    name_parts = F.col("people")
    matches = F.col("values")
    pattern = detection.candidate_pattern(name_parts)
    is_affected = F.coalesce(F.array_size(matches) > 0, F.lit(False))
    candidates = F.transform(
        matches,
        lambda value, index: F.struct(
            F.length(F.col("gaps")[index]).alias("gap"),
            value.alias("value"),
            detection.classify_candidate(value, name_parts).alias("kind"),
        ),
    )
    scanned_docs = (
        docs.select(F.struct("*").alias("doc"))
        .withColumn("people", detection.people(text))
        .withColumn("values", F.regexp_extract_all(text, pattern, 0))
        .withColumn("gaps", F.when(is_affected, F.split(text, pattern)))
    )
    return materialize(
        scanned_docs.select(
            F.monotonically_increasing_id().alias("row"),
            F.col("doc")
            .withField(text_column, F.when(~is_affected, text))
            .alias("doc"),
            "gaps",
            candidates.alias("candidates"),
            is_affected.alias("is_affected"),
        ),
        "is_affected",
    )
