"""The five sentiment labels shown on the dashboards."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class Label(NamedTuple):
    """A sentiment label for scores from ``lower_bound`` (inclusive) to the next label's bound (exclusive)."""

    key: str
    lower_bound: float
    text: str
    color: str


# Thresholds, display text and chart colours, from most positive to most negative.
LABELS = (
    VERY_POSITIVE := Label("very_positive", 0.6, "😊 Very Positive", "#43a047"),
    POSITIVE := Label("positive", 0.3, "🙂 Positive", "#66bb6a"),
    NEUTRAL := Label("neutral", -0.3, "😐 Neutral", "#fbc02d"),
    NEGATIVE := Label("negative", -0.6, "🙁 Negative", "#ef6c00"),
    VERY_NEGATIVE := Label(
        "very_negative", float("-inf"), "😠 Very Negative", "#d32f2f"
    ),
)


def _label_field(score: Column, field: str) -> Column:
    score = score.cast("double")
    # Handle NaN first: Spark orders it above every number, so it would otherwise get the top label.
    case_expr = F.when(F.isnan(score), getattr(VERY_NEGATIVE, field))
    for label in LABELS:
        case_expr = case_expr.when(score >= label.lower_bound, getattr(label, field))
    return case_expr


def label_key(score: Column) -> Column:
    """Return the key of a score's label."""
    return _label_field(score, "key")


def label_text(score: Column) -> Column:
    """Return the display text of a score's label."""
    return _label_field(score, "text")


def label_color(score: Column) -> Column:
    """Return the chart colour of a score's label."""
    return _label_field(score, "color")


def score_text(score: Column) -> Column:
    """Format a score to two decimal places."""
    return F.format_string("%.2f", score)
