"""Generator expressions that prevent Catalyst from re-evaluating expensive columns.

Predicate pushdown moves a filter below the projection that computes its input, inlining the expression
at every reference. Catalyst also infers such a filter from a plain ``explode`` of a column. The
generators in this module block both optimizations.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(value: Column) -> Column:
    """Return ``value``, evaluated once per row regardless of how many downstream filters reference it."""
    return F.explode(F.array(value))


def explode_outer_as(array_col: str, output_col: str) -> Column:
    """Explode an array into ``output_col``. A null or empty array yields a single null."""
    return F.explode_outer(array_col).alias(output_col)


def posexplode_outer_as(array_col: str, output_col: str) -> Column:
    """Like :func:`explode_outer_as`, but also return each element's zero-based ``position``."""
    return F.posexplode_outer(array_col).alias("position", output_col)


def element_at_offset(array_col: str, offset: int) -> Column:
    """Return the element at ``position + offset``, or null if out of bounds."""
    return F.get(array_col, F.col("position") + offset)
