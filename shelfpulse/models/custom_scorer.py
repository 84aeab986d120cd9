"""Score reviews with an arbitrary Python function, for teams that must reproduce an existing scorer's results."""

import math
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfpulse.functions import text
from shelfpulse.streaming.sentiment import Scorer

FAILED_SCORE = 0.0


def make_function_scorer(polarity_fn: Callable[[str], float]) -> Scorer:
    """Build a scorer that calls ``polarity_fn`` on each review, with surrounding spaces trimmed.

    If the function raises or does not return a finite number, the review scores 0, so a bad record
    cannot fail the stream. ``ImportError`` is re-raised, as it indicates a broken environment rather
    than bad data. Reviews are processed in Arrow batches, and duplicates within a batch are scored once.
    """

    def score_or_neutral(review: str) -> float:
        try:
            score = float(polarity_fn(review))
        except ImportError:
            raise
        except Exception:
            return FAILED_SCORE
        return score if math.isfinite(score) else FAILED_SCORE

    @F.pandas_udf("float")
    def score_udf(reviews: pd.Series) -> pd.Series:
        return reviews.map(
            {review: score_or_neutral(review) for review in reviews.unique()}
        )

    def score(reviews: DataFrame) -> DataFrame:
        return reviews.where(text.is_scorable("review")).withColumn(
            "sentiment", score_udf(F.trim("review"))
        )

    return score
