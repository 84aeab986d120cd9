"""Learn a sentiment lexicon from star ratings."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfpulse.operators.lexicon import learn_polarities
from shelfpulse.operators.ratings import get_non_neutral_reviews
from shelfpulse.sources.word_lists import POLAR


def learn_lexicon(
    export_df: DataFrame, stop_words: Collection[str], output_path: str
) -> DataFrame:
    """Write a new lexicon for the sentiment job and return its words with their supporting statistics."""
    polarities_df = learn_polarities(get_non_neutral_reviews(export_df), stop_words)
    polarities_df.select("word", "polarity", F.lit(POLAR).alias("kind")).write.parquet(
        output_path
    )
    return polarities_df
