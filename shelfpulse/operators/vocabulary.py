"""Topic-wide vocabulary statistics: word frequencies across reviews and books."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfpulse.functions import arrays, text
from shelfpulse.operators.lookup import LookupTable
from shelfpulse.operators.messages import explode_words
from shelfpulse.operators.ranking import top_per_group
from shelfpulse.storage.scratch import materialize


def word_frequencies(reviews: DataFrame, stop_words: Collection[str]) -> DataFrame:
    """Compute each word's occurrence, review and book counts, and its share of all occurrences."""
    # Each review's tokens are sorted, so a word's first occurrence differs from the preceding token.
    is_first_occurrence = ~F.col("word").eqNullSafe(
        arrays.element_at_offset("pieces", -1)
    )
    vocabulary = materialize(
        reviews.select("book", F.sort_array(text.pieces("review")).alias("pieces"))
        .select("*", arrays.posexplode_outer_as("pieces", "word"))
        .where(text.is_word("word", stop_words))
        .groupBy("word", "book")
        .agg(
            F.count("*").alias("occurrences"),
            F.count_if(is_first_occurrence).alias("reviews"),
        )
        .groupBy("word")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            F.sum("reviews").alias("reviews"),
            F.count("book").alias("books"),
        )
    )
    total_occurrences = vocabulary.agg(F.sum("occurrences")).scalar()
    return vocabulary.withColumn("share", F.col("occurrences") / total_occurrences)


def book_keywords(
    reviews: DataFrame, stop_words: Collection[str], size: int = 10
) -> DataFrame:
    """Return each book's top words by TF-IDF ``weight``, treating all its reviews as one document."""
    word_counts = materialize(
        explode_words(reviews.where(F.col("book").isNotNull()), stop_words, "book")
        .groupBy("book", "word")
        .agg(F.count("*").alias("word_count"))
    )
    total_books = word_counts.agg(F.count_distinct("book")).scalar()
    doc_frequencies = LookupTable(
        word_counts.groupBy("word").agg(F.count("*").alias("books")), ["word"]
    )
    tfidf = doc_frequencies.join(word_counts, spread_by="book").withColumn(
        "weight", F.col("word_count") * (1 + F.ln(total_books / F.col("books")))
    )
    top_words = top_per_group(tfidf, ["book"], size, [F.desc("weight"), "word"])
    return top_words.select("book", "place", "word", "word_count", "books", "weight")


def stop_word_candidates(
    reviews: DataFrame, stop_words: Collection[str], one_in_n: int = 20
) -> DataFrame:
    """Find stop words with punctuation (``punctuated``) and words in at least 1/``one_in_n`` of reviews (``common``)."""
    # Append a null sentinel to each review's tokens to get the total review count in the same pass.
    distinct_tokens = F.array_append(
        F.array_distinct(text.pieces("review")), F.lit(None).cast("string")
    )
    review_counts = materialize(
        reviews.select(F.explode(distinct_tokens).alias("word"))
        .groupBy("word")
        .agg(F.count("*").alias("reviews"))
    )
    total_reviews = (
        review_counts.where(F.col("word").isNull()).select("reviews").scalar()
    )
    reason = F.when(text.is_listed("bare_word", stop_words), "punctuated").when(
        F.col("reviews") * one_in_n >= total_reviews, "common"
    )
    return (
        review_counts.where(text.is_word("word", stop_words))
        .withColumn("bare_word", text.strip_punctuation("word"))
        .select(
            "word",
            reason.alias("reason"),
            "reviews",
            (F.col("reviews") / total_reviews).alias("share"),
        )
        .where(F.col("reason").isNotNull())
    )
