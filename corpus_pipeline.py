"""Pipeline that filters, deduplicates, pseudonymizes and packs raw documents into training sequences.

Each stage takes the Spark session, the previous stage's output and the directory of tables used to
train the classifiers. Every stage except the last preserves its input columns.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfpulse.llm import language, quality
from shelfpulse.llm.near_duplicates import drop_near_duplicates
from shelfpulse.llm.pii import replace_pii
from shelfpulse.llm.reports import (
    packing_plan,
    read_documents,
    read_table,
    surrogate_key,
)
from shelfpulse.storage.scratch import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with null or blank text, or a nearest-neighbour quality score below the threshold."""
    model = quality.fit_quality(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    scored = quality.score_quality(_select_text_and_doc(docs, F.struct("*")), model)
    return scored.where(F.col("quality_score") >= quality.QUALITY_THRESHOLD).select(
        "doc.*"
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match no labelled language, or whose text is null or contains no letters."""
    model = language.fit_language_model(read_table(spark, sf_dir, "documents"))
    identified = language.identify_language(
        _select_text_and_doc(docs, F.struct("*")), model
    )
    return identified.where("language_accepted").select("doc.*")


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop duplicate rows and near duplicates, keeping the lowest id. Texts with no words are all kept."""
    return drop_near_duplicates(docs)


def pseudonymize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogates and update ``n_chars`` where the text changed. No rows are dropped."""
    without_text = F.struct("*").withField("text", F.lit(""))
    replaced = replace_pii(
        _select_text_and_doc(docs, without_text), surrogate_key(spark)
    )
    doc = F.col("doc").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        is_changed = F.array_size("pii_spans") > 0
        doc = doc.withField(
            "n_chars",
            F.when(is_changed, F.length("text")).otherwise(F.col("doc.n_chars")),
        )
    return replaced.select(doc.alias("doc")).select("doc.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, one row per segment. Null text yields a single end token."""
    return packing_plan(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_per_group),
    ("pii", pseudonymize),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each as Parquet. Empty input yields empty output."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _select_text_and_doc(docs: DataFrame, doc_struct: Column) -> DataFrame:
    """Select ``text`` and nest ``doc_struct`` as ``doc`` so its fields cannot collide with added columns."""
    return docs.select("text", doc_struct.alias("doc"))
