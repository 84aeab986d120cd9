"""Row indexing within a partition."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# monotonically_increasing_id stores the per-partition row counter in its lower 33 bits.
_COUNTER_MASK = (1 << 33) - 1


def row_index_in_partition() -> Column:
    """Return the zero-based index of each row within its partition."""
    return F.monotonically_increasing_id().bitwiseAND(_COUNTER_MASK)
