"""Lexicon scoring as a column expression, with no Python worker, join or shuffle."""

import json
import zlib
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Lexicon:
    """Polarities of opinion words, and the multipliers that modifiers apply to the next word."""

    polarities: Mapping[str, float]
    modifiers: Mapping[str, float] = field(default_factory=dict)


def build_lookup(
    mapping: Mapping[str, object], value_type: str = "double"
) -> Callable[[Column], Column]:
    """Return a function that looks up a token column in ``mapping``, yielding null for missing keys.

    Spark map lookups are linear scans. Hashing the entries into an array of small maps, indexed
    by CRC32, keeps the cost per token independent of the number of entries.

    Wrap the lookup in ``arrays.evaluate_once`` if the rows may come from ``createDataFrame``. Spark
    evaluates a plain projection of such rows before constant folding, which would rebuild the array
    for every token.
    """
    buckets: list[dict[str, object]] = [{} for _ in range(len(mapping) + 1)]
    for word, value in mapping.items():
        buckets[zlib.crc32(word.encode()) % len(buckets)][word] = value
    hash_table = F.from_json(
        F.lit(json.dumps(buckets)), f"array<map<string, {value_type}>>"
    )

    def lookup(token: Column) -> Column:
        index = (F.crc32(token.cast("binary")) % len(buckets)).cast("int")
        return F.try_element_at(F.get(hash_table, index), token)

    return lookup


def token_polarities(tokens: Column, lexicon: Lexicon) -> Column:
    """Return the polarity of each opinion word in ``tokens``, including duplicates."""
    return F.array_compact(F.transform(tokens, build_lookup(lexicon.polarities)))


def lexicon_matches(tokens: Column, lexicon: Lexicon) -> Column:
    """Return each opinion word's ``polarity`` and the ``factor`` of any modifier directly before it."""
    lookup_polarity = build_lookup(lexicon.polarities)
    lookup_factor = build_lookup(lexicon.modifiers)

    def build_match(value: Column, index: Column) -> Column:
        prev_token = F.get(tokens, index - 1)
        return F.when(
            value.isNotNull(),
            F.struct(
                value.alias("polarity"), lookup_factor(prev_token).alias("factor")
            ),
        )

    return F.array_compact(
        F.transform(F.transform(tokens, lookup_polarity), build_match)
    )


def modified_value(hit: Column) -> Column:
    """Return the polarity of a :func:`lexicon_matches` element, scaled and clamped if it has a modifier."""
    return F.when(hit.factor.isNull(), hit.polarity).otherwise(
        clamp(hit.polarity * hit.factor)
    )


def clamp(score: Column) -> Column:
    """Clamp a score to [-1, 1]."""
    return F.greatest(F.lit(-1.0), F.least(F.lit(1.0), score))


def mean_polarity(values: Column) -> Column:
    """Return the mean of ``values`` as a 32-bit float, or 0 for an empty array.

    Values are summed in sorted order so that word order cannot affect floating-point rounding.
    """
    total = F.aggregate(
        F.sort_array(values), F.lit(0.0), lambda acc, value: acc + value
    )
    return (total / F.greatest(F.size(values), F.lit(1))).cast("float")
