"""Reports that run each operator on a directory of ``documents``, ``labels`` and ``embeddings`` Parquet tables.

The classifier reports hold out one fold of the documents to show how well the models generalize.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfpulse.llm import byte_bpe, language, packing, quality, search, toxicity
from shelfpulse.llm.batches import sanitize_text
from shelfpulse.llm.near_duplicates import find_near_duplicates
from shelfpulse.llm.pii import replace_pii
from shelfpulse.llm.similarity_sketch import JaccardCriterion
from shelfpulse.llm.token_counts import count_tokens
from shelfpulse.llm.tokenizer import resolve_tokenizer_path
from shelfpulse.sources.tables import spread

TOKENIZER = "byte_bpe_50k.json"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
END_ID = 0
TOKEN_LIMIT = 512
VECTOR_SCALE = 1024
QUERY_STRIDE = 100
TOP_K = 10
SURROGATE_KEY_SETTING = "spark.shelfpulse.pii.secret"

logger = logging.getLogger(__name__)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table with enough partitions to use all cores."""
    docs = read_table(spark, data_dir, "documents")
    return spread(docs, like=docs)


def surrogate_key(spark: SparkSession) -> str:
    """Return the PII secret from the session config, falling back to a public default meant for testing."""
    if key := spark.conf.get(SURROGATE_KEY_SETTING, None):
        return key
    logger.warning(
        "%s is not set: anyone can test a guess against these surrogates",
        SURROGATE_KEY_SETTING,
    )
    return "public key for trials"


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return byte and token counts per document, flagging documents over 512 tokens."""
    return count_tokens(
        read_documents(spark, sf_dir), resolve_tokenizer_path(TOKENIZER)
    ).select(
        "doc_id",
        F.octet_length(sanitize_text("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 10 neighbours by inner product for every 100th vector, after quantizing to steps of 1/1024."""
    quantized = search.quantize("embedding", VECTOR_SCALE)
    vectors = read_table(spark, sf_dir, "embeddings").withColumn("embedding", quantized)
    return search.top_k(
        vectors.where(F.col("vec_id") % QUERY_STRIDE == 0), vectors, TOP_K
    )


def pseudonymized_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by surrogates, plus the replacement count and spans."""
    pseudonymized = replace_pii(
        read_table(spark, sf_dir, "documents").select("doc_id", "text"),
        surrogate_key(spark),
    )
    return pseudonymized.select(
        "doc_id", "text", F.array_size("pii_spans").alias("n_replaced"), "pii_spans"
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on an 80% split of the labels."""
    docs = read_documents(spark, sf_dir)
    held_out = _in_fold(0, of=5)
    model = toxicity.fit_toxicity(
        docs, read_table(spark, sf_dir, "labels").where(~held_out)
    )
    return _select_predictions(
        toxicity.score_toxicity(docs, model),
        held_out,
        F.col("toxicity"),
        toxicity.TOXICITY_THRESHOLD,
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's predicted language and acceptance flag, using a model trained on a 75% split."""
    docs = read_documents(spark, sf_dir)
    held_out = _in_fold(2, of=4)
    return language.identify_language(
        docs, language.fit_language_model(docs.where(~held_out))
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("language").alias("lang_pred"),
        F.col("language_score").alias("score"),
        F.col("language_accepted").alias("accepted"),
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on a 75% split of the labels."""
    docs = read_documents(spark, sf_dir)
    held_out = _in_fold(2, of=4)
    model = quality.fit_quality(
        docs, read_table(spark, sf_dir, "labels").where(~held_out)
    )
    return _select_predictions(
        quality.score_quality(docs, model),
        held_out,
        F.col("quality_score"),
        quality.QUALITY_THRESHOLD,
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the position of each document piece after packing into 2,048-token sequences."""
    return packing_plan(read_documents(spark, sf_dir))


def packing_plan(docs: DataFrame) -> DataFrame:
    """Split and pack ``docs``, replacing token ids with a checksum to avoid shuffling them."""
    pieces = packing.split_into_pieces(docs, resolve_tokenizer_path(TOKENIZER), END_ID)
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
    )


def duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard similarity threshold of 0.8 on word bigrams."""
    return find_near_duplicates(
        read_documents(spark, sf_dir), JaccardCriterion(shingle_words=2, threshold=0.8)
    )


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return digests of each document's token ids and decoded bytes, plus its last token's end offset."""
    return byte_bpe.round_trip(
        read_documents(spark, sf_dir), resolve_tokenizer_path(MULTILINGUAL_RANKS)
    ).select(
        "doc_id",
        F.array_size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded_bytes", 256).alias("decoded_sha256"),
        F.coalesce(F.try_element_at("token_ends", F.lit(-1)), F.lit(0))
        .cast("long")
        .alias("n_chars"),
    )


def _in_fold(fold: int, of: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % of == fold


def _select_predictions(
    scored_docs: DataFrame, held_out: Column, score: Column, threshold: float
) -> DataFrame:
    predicted = (score >= threshold).cast("int")
    return scored_docs.select(
        "doc_id",
        held_out.alias("held_out"),
        score.alias("score"),
        predicted.alias("predicted"),
    )
