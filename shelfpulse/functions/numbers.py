"""Numeric helpers that avoid precision errors in comparisons."""

from functools import reduce
from operator import mul

from pyspark.sql import Column
from pyspark.sql import functions as F

EPSILON = 1e-12


def snap_to_zero(value: Column) -> Column:
    """Round values within ``EPSILON`` of zero to 0.0 to remove floating-point noise."""
    return F.when(F.abs(value) <= EPSILON, 0.0).otherwise(value)


def exact_product(*factors: Column | int) -> Column:
    """Product of whole numbers with 38 digits, for comparing fractions of very large counts."""
    return reduce(mul, (F.lit(factor).cast("decimal(38,0)") for factor in factors))
