"""Registry of all reports, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.plans import (
    publishing,
    scores,
    sentiment_streams,
    serving,
    topic,
    trend_streams,
    words,
)

Report = Callable[[SparkSession, str], DataFrame]


def all_reports() -> dict[str, Report]:
    """Return the public functions defined in the report modules, keyed by name."""
    return {
        name: function
        for module in (
            publishing,
            topic,
            trend_streams,
            sentiment_streams,
            serving,
            words,
            scores,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
