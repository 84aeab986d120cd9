"""Build labelled examples from exported reviews and their star ratings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfpulse.functions import text

MIN_STARS = 1
NEUTRAL_STARS = 3
MAX_STARS = 5


def get_rated_reviews(export: DataFrame) -> DataFrame:
    """Return ``row_id``, ``stars`` and ``review`` for the scorable reviews with a valid rating."""
    return export.select("row_id", "stars", F.col("review_text").alias("review")).where(
        F.col("stars").between(MIN_STARS, MAX_STARS) & text.is_scorable("review")
    )


def get_non_neutral_reviews(export: DataFrame) -> DataFrame:
    """Return the reviews with a non-neutral rating, labelled with ``is_positive``."""
    non_neutral = get_rated_reviews(export).where(F.col("stars") != NEUTRAL_STARS)
    return non_neutral.withColumn("is_positive", F.col("stars") > NEUTRAL_STARS)
