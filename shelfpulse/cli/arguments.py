"""Shared CLI arguments and helpers for declaring subcommands."""

import argparse
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from shelfpulse import schemas
from shelfpulse.functions.polarity import Lexicon
from shelfpulse.functions.times import DAY, HOUR, MINUTE, SECOND
from shelfpulse.sources.english_lexicon import default_lexicon
from shelfpulse.sources.topics import open_topic
from shelfpulse.sources.word_lists import (
    StopWords,
    default_stop_words,
    load_lexicon,
    load_stop_words,
)

Argument = Callable[[argparse.ArgumentParser], object]

_UNITS = {"second": SECOND, "minute": MINUTE, "hour": HOUR, "day": DAY}


@dataclass(frozen=True)
class Command:
    """A subcommand's name, help summary, handler and arguments."""

    name: str
    summary: str
    run: Callable[[SparkSession, argparse.Namespace], None]
    arguments: Sequence[Argument]

    def add_to(self, subparsers: argparse._SubParsersAction) -> None:
        parser = subparsers.add_parser(
            self.name, help=self.summary, description=self.summary
        )
        parser.set_defaults(run=self.run)
        for add_argument in self.arguments:
            add_argument(parser)


def argument(name: str, description: str, **kwargs: Any) -> Argument:
    """Return a function that adds an argument to a parser. Options with no default or action are required."""
    if name.startswith("--") and not {"default", "action"} & kwargs.keys():
        kwargs["required"] = True
    if kwargs.get("default") is not None:
        description += " (default: %(default)s)"
    return lambda parser: parser.add_argument(name, help=description, **kwargs)


def duration(text: str) -> timedelta:
    """Parse a duration such as ``30 seconds`` or ``1 minute``."""
    match = re.fullmatch(rf"(\d+) ?({'|'.join(_UNITS)})s?", text.strip())
    if not match:
        raise argparse.ArgumentTypeError(
            f"{text!r} is not a duration such as '30 seconds'"
        )
    return int(match[1]) * _UNITS[match[2]]


def utc_time(text: str) -> datetime:
    """Parse an ISO date or timestamp into a naive UTC datetime. Assume UTC if no offset is given."""
    parsed = datetime.fromisoformat(text)
    return parsed.astimezone(UTC).replace(tzinfo=None) if parsed.tzinfo else parsed


SOURCE = argument(
    "--source", "topic to read: kafka://HOST:PORT/NAME or a folder", type=open_topic
)
TOPIC = argument(
    "--topic",
    "topic to publish to: kafka://HOST:PORT/NAME or a folder",
    type=open_topic,
)
OUTPUT = argument("--output", "folder to write to")
CHECKPOINT = argument("--checkpoint", "this job's own checkpoint folder")
EXPORT = argument("--export", "Parquet table of the merged review export")
LEXICON = argument(
    "--lexicon",
    "Parquet table of word, polarity and kind; built-in English if omitted",
    default=None,
)
STOP_WORDS = argument(
    "--stop-words",
    "Parquet table of word and stage; built-in English if omitted",
    default=None,
)


def export(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Read the review table given by ``--export``."""
    return spark.read.schema(schemas.REVIEW_ROWS).parquet(args.export)


def lexicon(spark: SparkSession, args: argparse.Namespace) -> Lexicon:
    """Load the lexicon given by ``--lexicon``, or the built-in default."""
    return (
        load_lexicon(spark.read.parquet(args.lexicon))
        if args.lexicon
        else default_lexicon()
    )


def stop_words(spark: SparkSession, args: argparse.Namespace) -> StopWords:
    """Load the stop words given by ``--stop-words``, or the built-in defaults."""
    return (
        load_stop_words(spark.read.parquet(args.stop_words))
        if args.stop_words
        else default_stop_words()
    )
